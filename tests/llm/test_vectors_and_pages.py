"""Operators on embeddings and web pages, against brute force and pages made up for the test."""

import math

import numpy as np
import pytest

from dailygrid.llm import jobs, permutation_index, product_quantisation, url_templates, wrappers
from dailygrid.llm.components import components, smallest_linked

VECTORS = "vec_id long, embedding array<float>, label int, component string"


@pytest.fixture(scope="module")
def odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 16))
    vectors[200:300] = vectors[0] + 0.1 * rng.normal(size=(100, 16))
    vectors[300:310] = vectors[1]
    rows = [(i, v.tolist(), int(i) % 2, "c") for i, v in enumerate(vectors)]
    bad = [(400, None, 1, "c"), (401, [0.0] * 16, 1, "c"), (402, [math.nan] * 16, 1, "c"), (403, [1.0], 1, "c"), (404, [math.inf] + [1.0] * 15, 1, "c"), (405, rows[1][1], None, "c")]
    return spark.createDataFrame([*rows, *bad], VECTORS)


def usable(rows):
    return [(r.vec_id, np.array(r.embedding, float), r.label) for r in rows if r.vec_id < 400 or r.vec_id == 405]


def test_near_copies_equal_brute_force(odd_vectors):
    rows = usable(odd_vectors.collect())
    units = np.array([v / np.linalg.norm(v) for _, v, _ in rows])
    labels = np.array([-1 if label is None else label for *_, label in rows])
    left, right = np.nonzero(np.triu((units @ units.T >= 0.98) & (labels[:, None] == labels) & (labels >= 0), 1))
    lowest = smallest_linked(len(rows), left, right)
    links = np.bincount(left, minlength=len(rows)) + np.bincount(right, minlength=len(rows))
    expected = {rows[i][0]: (links[i], rows[lowest[i]][0]) for i in range(len(rows))}
    found = product_quantisation.near_duplicates(odd_vectors, lists=5, block_rows=16).collect()
    assert len(found) == 406 and links.sum() > 0
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected | {i: (0, i) for i in range(400, 405)}


def test_links_across_list_borders_are_found(spark):
    angles = np.random.default_rng(2).uniform(0, 2 * np.pi, 300)
    units = np.stack([np.cos(angles), np.sin(angles)], 1)
    vectors = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(units)], "vec_id long, embedding array<double>, label int")
    links = (units @ units.T >= 0.98).sum(1) - 1
    assert {r.vec_id: r.n_links for r in product_quantisation.near_duplicates(vectors, lists=8).collect()} == dict(enumerate(links))


def test_nearest_neighbours_against_brute_force(odd_vectors):
    found = {}
    for row in permutation_index.nearest_neighbours(odd_vectors, odd_vectors.where("vec_id % 20 = 0"), segment_rows=128).collect():
        found.setdefault(row.query_id, {})[row["rank"]] = (row.score, row.vec_id)
    rows, hits = usable(odd_vectors.collect()), 0
    assert sorted(found) == list(range(0, 400, 20))
    for query, own in found.items():
        nearest = sorted((float(np.sqrt(((v - rows[query][1]) ** 2).sum())), i) for i, v, _ in rows if i != query)[:10]
        assert [own[k] for k in range(1, 11)] == sorted(own.values())
        hits += len({i for _, i in nearest} & {i for _, i in own.values()})
    assert hits >= 0.9 * 10 * len(found)


def test_vectors_of_an_empty_table(odd_vectors):
    none = odd_vectors.limit(0)
    assert product_quantisation.near_duplicates(none).count() == 0
    assert permutation_index.nearest_neighbours(none, none).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 140)}


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p><p>no";</script></head><body class="with-sidebar">
<header>Shop</header><nav><ul><li><a>Home</a><li><a>News</a></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>Title {n}</h1><p>First &amp; <b>bold</b>
 text<p>Second&nbsp;part {n}<br>more</p><!-- <p>hidden</p> --><form>Sign up</form></article>
<div id="comments"><p>Great!</p></div><aside>Other</aside><footer>&copy; Shop"""


def test_main_text(spark):
    pages = [(n, f"https://a.example/{n}", PAGE.replace("{n}", str(n))) for n in range(6)]
    plain = "<div class=menu>Home</div><div><p>Only <i>this</i></p></div>"
    pages += [(10, None, None), (11, "x", ""), (12, "https://b.example/", plain), (13, "https://a.example/new", plain), (14, "https://a.example/0", "no tags &lt;"), (15, None, "<p" * 50_000)]
    found = {r.page_id: r.text for r in wrappers.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[3] == "Title 3\n\nFirst & bold text\n\nSecond part 3 more"
    assert [found[i] for i in (10, 11, 12, 13, 14)] == ["", "", "Only this", "Only this", "no tags <"]
    assert len(found) == 12


def test_template_texts_go_and_bodies_stay(spark):
    notice = "<div class=hint>We ship abroad</div>"
    copies = [f"<div class=a>Copy {n}</div>{notice}<div class=text>The same long body</div>" for n in range(150)]
    others = [f"<div class=b>Page {n}</div>{notice}<div class=text>Body {n}</div>" for n in range(60)]
    articles = [f"<nav>Home</nav><article>{notice}<p>Story {n}</p></article>" for n in range(40)]
    mirrored = [f"<h1>{n}</h1><div>{'One body on all pages of the host. ' * 5}</div>" for n in range(20)]
    hosts = {"a": copies + others, "b": articles, "c": mirrored}
    pages = [(f"http://{host}.example/{n}", html) for host, own in hosts.items() for n, html in enumerate(own)]
    found = {r.url: r.text for r in wrappers.main_text(spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")).collect()}
    assert found["http://a.example/3"] == "Copy 3\n\nThe same long body"
    assert found["http://a.example/155"] == "Page 5\n\nBody 5"
    assert found["http://b.example/7"] == "Story 7"
    assert found["http://c.example/7"].startswith("7\n\nOne body on all pages")


def texts_of(spark, pages):
    rows = [(n, url, html, "h", 1) for n, (url, html) in enumerate(pages)]
    found = wrappers.main_text(spark.createDataFrame(rows, "page_id long, url string, html string, host string, template int")).collect()
    assert len(found) == len(pages)
    return {r.page_id: r.text for r in found}


def test_where_slots_and_groups_stand_decides(spark):
    """Pages made up for the test, whose names say nothing."""
    menu = "<div class=k1>" + "".join(f"<div class=k2><a>Part {i}</a></div>" for i in range(5)) + "</div>"
    teasers = "".join(f"<article><h3>Other story {i}</h3></article>" for i in range(3))
    story = "<div class=k3><h1>Title {n}</h1><div class=k4>" + "".join(f"<p>Paragraph {i} of story {{n}}, and what else there is to say about it.</p>" for i in range(9)) + "</div></div>"
    found = texts_of(spark, [(f"http://a.example/{n}", menu + story.replace("{n}", str(n)) + teasers) for n in range(40)])
    for n in (0, 39):
        assert found[n] == "\n\n".join([f"Title {n}", *(f"Paragraph {i} of story {n}, and what else there is to say about it." for i in range(9))])


def test_copies_of_an_article_do_not_cost_other_pages_their_text(spark):
    page = "<h1>{n}</h1><div class=t><p>First thing about {m}.</p><p>Second thing about {m}.</p></div>"
    found = texts_of(spark, [("http://a.example/", page.replace("{n}", str(n)).replace("{m}", str(max(n, 190)))) for n in range(200)])
    assert found[0] == "0\n\nFirst thing about 190.\n\nSecond thing about 190."
    assert found[199] == "199\n\nFirst thing about 199.\n\nSecond thing about 199."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<article><p class=related-work>A</p><p class='share-price'>B</p><div class=related-posts>C</div></article>", "A\n\nB"),
        ("<p>Let <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></math> hold", "Let x=1 hold"),
        ("<p data-x=it's>Body</p><p title='a > b' id = \"x>y\">More", "Body\n\nMore"),
        ("<p data-id=nav>A</p><video-player>B</video-player><video>C</video>", "A\n\nB"),
        ("<p>A<script " + 'a="1" ' * 5000, "A"),
    ],
)
def test_single_pages(page, text):
    assert "\n\n".join(wrappers.main_blocks(wrappers.blocks(page), set())) == text


def test_pages_of_an_empty_table(spark):
    assert texts_of(spark, [("http://a.example/", "<p>A")] * 3) == {0: "A", 1: "A", 2: "A"}
    assert wrappers.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_url_rules_and_templates(spark):
    urls = ["https://A.example.com/en/1?x", "http://www.example.com/en/2", "http://m.www.example.com/en", "ftp://b.net/es/3#y", "http://c.org", "none", None, "x://h.com?p/q", "http://É.org/a://b/c"]
    urls += [f"http://shop.net/fr/{i}" for i in range(30)] + [f"http://shop.org/fr/{i}" for i in range(30)] + [f"http://shop.org/de/{i}" for i in range(30)] + [f"http://shop.com/de/{i}" for i in range(30)]
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rows = {r.page_id: r for r in url_templates.judged(pages, jobs.URL_RULES).collect()}
    assert [(rows[i].host, rows[i].path, rows[i].rule) for i in range(9)] == [
        ("a.example.com", "/en/1", "example.com/en/"), ("www.example.com", "/en/2", "www.example.com/en/"), ("m.www.example.com", "/en", "com/"),
        ("b.net", "/es/3", "net/es/"), ("c.org", "", None), ("", "", None), ("", "", None), ("h.com", "", None), ("É.org", "/a://b/c", None),
    ]
    assert {rows[i].verdict for i in range(39, 69)} == {"block"} and {rows[i].verdict for i in range(69, 99)} == {"allow"}
    assert url_templates.judged(pages.limit(0), jobs.URL_RULES).count() == 0


def test_sections_of_large_hosts_keep_their_templates(spark):
    urls = [f"http://shop.net/fr/{i}" for i in range(300)] + [f"http://large.org/fr/{i}" for i in range(120)] + [f"http://large.org/{i}/x" for i in range(9000)]
    urls += [f"http://equal.org/part{i % 60}/{i}" for i in range(600)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: r for r in url_templates.judged(pages, jobs.URL_RULES).collect()}
    assert {(rows[i].template, rows[i].verdict) for i in range(300, 420)} == {("/fr/*", "block")}
    assert {rows[i].template for i in range(420, 9420)} == {"/*/x"}
    assert {rows[i].template for i in range(9420, 10020)} == {f"/part{i}/*" for i in range(60)}


def test_rare_sections_are_judged_by_their_name(spark):
    """URLs made up for the test: /de/ is fine wherever it is labelled, and rare on one host."""
    urls = [f"https://www.shop.com/de/{i}" for i in range(60)] + [f"https://b.net/{s}/{i}" for s in ("es", "fr") for i in range(60)]
    urls += [f"https://c.org/{s}/{i}" for s in ("es", "fr") for i in range(300)] + ["https://c.org/de/1", "https://c.org/de/2", "https://c.org/fr/1", "https://c.org/fr/1"]
    pages = spark.createDataFrame([*enumerate(urls), (None, None)], "page_id long, url string")
    found = url_templates.judged(pages, [("com", "/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]).collect()
    assert len(found) == len(urls) + 1
    verdicts = {(r.host, r.path.split("/")[1]): set() for r in found if r.path}
    for r in found:
        if r.path:
            verdicts[r.host, r.path.split("/")[1]].add(r.verdict)
    assert verdicts["c.org", "de"] == {"allow"} and verdicts["c.org", "fr"] == verdicts["c.org", "es"] == {"block"}
    assert url_templates.judged(pages.limit(0), []).count() == 0
