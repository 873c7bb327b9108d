"""Main text of web pages, with wrappers inferred from pages of the same host.

A page is read as a stream of text blocks, each with the path of elements that it lies in. A
wrapper is a regular expression without unions over such paths. It starts as the stream of one
page, with repeated runs folded into groups, and is aligned with further pages of the host: parts
that only one side has become optional, and a text that differs between pages becomes a slot. A text
that stays the same belongs to the template if all pages of the host have few distinct texts in its
place, and so does a repeated group, such as a menu or a list of headlines.

The main text is what a page puts into slots and groups. Where most of it stands decides whether the
page's article elements are its article or only teasers beside it. Names tell menus, notices and the
like from content, also on hosts with too few pages for a template.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from dailygrid.llm.shingles import sliced
from dailygrid.llm.tables import saved

SAMPLE_PAGES, LONGEST_GROUP, TEMPLATE_PAGES, LEAST_OWN = 12, 8, 4, 0.1
# How much more a character counts inside an article element when the place of the main text is sought.
ARTICLE_WEIGHT = 4

# Elements whose content is raw text, and not text of the page.
RAW = "script style noscript template iframe svg textarea title select object canvas audio video annotation-xml annotation"
# Elements that don't end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr "
    "math semantics mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtext munder munderover".split()
)
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that an opening block element ends if they are open.
ENDED_BY_BLOCKS = {"p"}
ENDED_BY_OWN_KIND = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ASIDE = set("nav footer aside form button menu dialog head".split())
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer masthead menu modal nav navbar "
    "navigation newsletter pagination popup sidebar sponsor sponsored subscribe toolbar".split()
)
# Words that only name something aside if nothing but words for its form stand beside them: "related-posts", but not "related-work".
VAGUE_NAMES = set("banner notice notices promo promotion related replies reply share sharing social widget".split())
FORM_NAMES = set(
    "area articles bar block bottom box buttons container icons inner items latest left links list "
    "more page panel posts right row section site stories this top wrap wrapper".split()
)
OWN_ARTICLE_NAMES = set("ad advert comment comments reply sponsored".split())
OWN_CONTENT = {"article", "main"}

# A quote only opens a value right after "=". Nothing is tried twice, so the time is linear.
_ATTRIBUTES = r"(?:[^>=]|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*+"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW.replace(' ', '|')})(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*)({_ATTRIBUTES})(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def blocks(page: str) -> list[tuple[str, str]]:
    """(path, text) of each text block in page order; a path names elements with their classes."""
    found: list[tuple[str, str]] = []
    stack: list[tuple[str, str]] = []
    parts: list[str] = []

    def finish() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(("/".join(name for _, name in stack), text))
        parts.clear()

    at = 0
    for token in _TOKEN.finditer(page):
        parts.append(page[at : token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name in ("br", "img"):
                parts.append(" ")
            continue
        finish()
        if token[2]:
            open_at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if open_at is not None:
                del stack[open_at:]
            continue
        ended = ENDED_BY_OWN_KIND.get(name, set())
        while stack and (stack[-1][0] in ENDED_BY_BLOCKS or stack[-1][0] in ended):
            stack.pop()
        if name not in EMPTY:
            words = " ".join("".join(m) for m in _NAMES.findall(token[4] or "")).lower().split()
            stack.append((name, ".".join([name, *words])))
    parts.append(page[at:])
    finish()
    return found


def folded(stream: list[tuple[str, str]]) -> list[dict]:
    """Wrapper parts of one page: repeated runs of paths become one group, other texts stay known."""
    parts: list[dict] = []
    for path, text in stream:
        parts.append({"paths": [path], "text": text, "many": False, "optional": False})
        for size in range(1, min(LONGEST_GROUP, len(parts) // 2) + 1):
            if [p["paths"] for p in parts[-size:]] == [p["paths"] for p in parts[-2 * size : -size]]:
                del parts[-size:]
                for part in parts[-size:]:
                    part |= {"many": True, "text": None}
                break
    return parts


def aligned(wrapper: list[dict], page: list[dict]) -> list[dict]:
    """The wrapper that fits all that `wrapper` fits, and `page`."""
    merged: list[dict] = []
    names = [[p["paths"][0] for p in side] for side in (wrapper, page)]
    for kind, a, b, c, d in SequenceMatcher(None, *names, autojunk=False).get_opcodes():
        if kind == "equal":
            for one, other in zip(wrapper[a:b], page[c:d], strict=True):
                merged.append(one | {"many": one["many"] or other["many"], "text": one["text"] if one["text"] == other["text"] else None})
        else:
            merged += [part | {"optional": True} for part in [*wrapper[a:b], *page[c:d]]]
    return merged


def steady_parts(streams: list[list[tuple[str, int]]]) -> list[tuple[str, int | None]]:
    """(path, text) of what never varies in the wrapper that fits all streams, and (path, None) of its repeated groups."""
    if len(streams) < TEMPLATE_PAGES:
        return []
    wrapper = folded(streams[0])
    for stream in streams[1:]:
        wrapper = aligned(wrapper, folded(stream))
    slots = {part["paths"][0] for part in wrapper if part["text"] is None or part["optional"]}
    groups = {part["paths"][0] for part in wrapper if part["many"]}
    return sorted({(part["paths"][0], part["text"]) for part in wrapper if part["paths"][0] not in slots}) + [(path, None) for path in sorted(groups)]


def fingerprint(*parts: str) -> int:
    return xxh3_64_intdigest("\0".join(parts)) - (1 << 63)


def main_blocks(found: list[tuple[str, str]], template: set[int]) -> list[str]:
    """The texts of a page's article or, if it has none, of all content, without those of the template.

    `template` holds fingerprints of texts in their place, and of the places of groups. Where next to
    nothing would be left, the pages of the host are copies, and the page keeps all.
    """
    paths = {path for path, _ in found if is_content(path)}
    articles = {path for path in paths if in_article(path)}
    content = [block for block in found if block[0] in paths]
    whole = _article(content, articles)
    if not template:
        return whole
    groups = {path for path in paths if fingerprint(path) in template}
    own = [block for block in content if fingerprint(*block) not in template]
    if groups:
        region = _region(own, articles)
        own = [(path, text) for path, text in own if path not in groups or path.startswith(region)]
    kept = _article(own, articles)
    return kept if sum(map(len, kept)) >= LEAST_OWN * sum(map(len, whole)) else whole


def _article(content: list[tuple[str, str]], articles: set[str]) -> list[str]:
    """Texts of the article elements or of all others, wherever most of the text is."""
    chars = [0, 0]
    for path, text in content:
        chars[path in articles] += len(text)
    inside = chars[True] > 0 and ARTICLE_WEIGHT * chars[True] >= chars[False]
    return [text for path, text in content if (path in articles) == inside]


def _region(content: list[tuple[str, str]], articles: set[str]) -> str:
    """The path of the innermost element around more than half of the text, with a slash at its end."""
    weights: Counter[str] = Counter()
    for path, text in content:
        weights[path] += len(text) * (ARTICLE_WEIGHT if path in articles else 1)
    region, least = "", sum(weights.values()) / 2
    while weights:
        inner: Counter[str] = Counter()
        for path, weight in weights.items():
            step = path.find("/", len(region))
            if step >= 0:
                inner[path[: step + 1]] += weight
        most = max(inner, key=inner.__getitem__, default=None)
        if most is None or inner[most] <= least:
            break
        region, weights = most, Counter({path: weight for path, weight in weights.items() if path.startswith(most)})
    return region


def in_article(path: str) -> bool:
    return any(step.split(".")[0] in OWN_CONTENT or "main" in step.split(".")[1:] for step in path.split("/"))


def is_content(path: str) -> bool:
    """Whether no element of the path is a menu, notice, advert, comment or the like."""
    inside = False
    for step in path.split("/"):
        name, *names = step.split(".")
        inside = inside or name in OWN_CONTENT
        if name in ASIDE or name == "header" and not inside:
            return False
        if name not in ("html", "body", "main") and any(_names_aside(n, name) for n in names):
            return False
    return True


def _names_aside(name: str, element: str) -> bool:
    words = set(re.findall(r"[a-z]+", name))
    if element == "article":
        return bool(words & OWN_ARTICLE_NAMES)
    return bool(words & ASIDE_NAMES) or bool(words & VAGUE_NAMES) and words <= VAGUE_NAMES | FORM_NAMES


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^:/?#]+://([^/?#]*)", 1))


def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's blocks as JSON, with a fingerprint in place of each text."""
    for batch in sliced(batches, "html"):
        streams = [json.dumps([(p, fingerprint(p, t)) for p, t in blocks(page)]) if page else None for page in batch["html"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["host"], batch["place"], pa.array(streams, pa.string())], ["host", "place", "stream"])


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of the path and of the text of each block."""
    for batch in sliced(batches, "html"):
        found = [(row, fingerprint(p), fingerprint(p, t)) for row, page in enumerate(batch["html"].to_pylist()) for p, t in blocks(page)]
        row, path, text = (pa.array([f[i] for f in found], pa.int64()) for i in range(3))
        yield pa.RecordBatch.from_arrays([batch["host"].take(row), path, text], ["host", "path", "text"])


def _inferred(group: pa.Table) -> pa.Table:
    fixed = steady_parts([json.loads(s) for s in sorted(group["stream"].to_pylist())])
    paths, texts = pa.array([fingerprint(p) for p, _ in fixed], pa.int64()), pa.array([t for _, t in fixed], pa.int64())
    return pa.table({"host": pa.array([group["host"][0].as_py()] * len(fixed), pa.string()), "path": paths, "text": texts})


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, "html"):
        texts = []
        for page, template in zip(batch["html"].to_pylist(), batch["template"].to_pylist(), strict=True):
            texts.append("\n\n".join(main_blocks(blocks(page) if page else [], set(template or []))))
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def main_text(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """page_id, url and text for every row of `pages` (page_id, url, html).

    White space inside a block becomes one space, and blocks are joined by an empty line. Null and
    empty pages have an empty text. A host's wrapper is inferred from at most `sample_pages` of its
    pages. What is fixed in it is dropped, wherever that very text stands in its place, if the place
    has at least TEMPLATE_PAGES blocks for each distinct text over all pages of the host. Under the same
    condition its repeated groups are dropped, unless most of a page's text stands around them. Pages
    without a host share a wrapper. Fewer than TEMPLATE_PAGES pages can't show what their template is, so
    only tags and names count there. Repeated rows count as pages of their own.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    rows = rows.withColumn("host", host_of(F.col("url")))
    # One page for each place, chosen by fingerprint before rows are shuffled, so a large host costs no more than others.
    placed = rows.where("html <> ''").select("host", "html", F.pmod(F.xxhash64("html"), F.lit(sample_pages)).alias("place"))
    picked = placed.mapInArrow(_streams, "host string, place long, stream string").groupBy("host", "place").agg(F.min("stream").alias("stream"))
    fixed = saved(picked.groupBy("host").applyInArrow(_inferred, "host string, path long, text long"), "wrappers")
    texts = placed.select("host", "html").mapInArrow(_places, "host string, path long, text long").groupBy("host", "path", "text").agg(F.count("*").alias("blocks"))
    steady = texts.groupBy("host", "path").agg(F.sum("blocks").alias("blocks"), F.count("*").alias("texts")).where(F.col("blocks") >= TEMPLATE_PAGES * F.col("texts"))
    templates = saved(fixed.join(steady, ["host", "path"]).groupBy("host").agg(F.collect_set(F.coalesce("text", "path")).alias("template")), "templates")
    return rows.join(templates, "host", "left").select("page_id", "url", "html", "template").mapInArrow(_extracted, "page_id long, url string, text string")
