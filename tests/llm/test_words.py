"""Source divergence and phrases, against plain Python versions of their definitions."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from dailygrid.llm import divergence, phrases

DOCS = "doc_id long, text string, lang string, source string, term string, uses int, phrase string"


@pytest.fixture(scope="module")
def made_up_docs(spark):
    """Texts made up for the test, with null, empty and long ones, ties and repeated rows."""
    rng = random.Random(4)
    words = ["Sun", "sun", "moon", "Öl", "öl", "été", "new", "york", "city", "a1b", "x"]
    rows = []
    for i in range(300):
        text = "".join(rng.choice(words) + rng.choice([" "] * 12 + ["\t", ", ", ". ", "\n", "\r", "\x0b", "  "]) for _ in range(rng.randrange(40)))
        rows.append((i, text + " new york city" * (i % 3), rng.choice(["en", "de", "", None]), rng.choice(["a", "b", "c", "", None]), "t", 1, "p"))
    rows += [(300, None, "en", "a", None, None, None), (301, "", "fr", "b", None, None, None), (302, None, "fr", None, None, None, None)]
    rows += [(303, "sun moon " * 60_000, "en", "c", None, None, None), *rows[:9]]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def brute_divergence(rows, least, ranks):
    groups, documents = defaultdict(Counter), defaultdict(Counter)
    for row in rows:
        text = "".join(c.lower() if c < "\x80" else c for c in row.text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        groups[row.lang or "", row.source or ""].update(terms)
        documents[row.lang or ""].update(set(terms))
    found = []
    for lang in {lang for lang, _ in groups}:
        kept = [t for t, n in documents[lang].items() if n >= least]
        own = {source: counts for (name, source), counts in groups.items() if name == lang}

        def shares(counts, kept=kept):
            size = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 2) // size for t in kept}

        whole = shares(sum(own.values(), Counter()))
        for source, counts in own.items():
            p, parts = shares(counts), {}
            others = {s: shares(c) for s, c in own.items() if s != source}
            parts["pair"] = [(-sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept), s.encode()) for s, q in others.items()]
            parts["term"] = [(-((p[t] - whole[t]) ** 2 // (p[t] + whole[t])), t.encode()) for t in kept if counts[t] and p[t] > whole[t]]
            for part, items in parts.items():
                top = sorted(items)[: ranks if part == "term" else None]
                found += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(top, 1)]
    return sorted(found)


@pytest.mark.parametrize(("least", "ranks"), [(10, 10), (1, 2)])
def test_divergence_equals_its_definition(made_up_docs, least, ranks):
    found = sorted(map(tuple, divergence.audited(made_up_docs, least, ranks).collect()))
    assert found == brute_divergence(made_up_docs.collect(), least, ranks)


def test_shares_of_huge_counts_are_exact(spark):
    uses, size = 3 * 10**14 + 7, 7 * 10**14 + 1
    exact = 1 + 10**9 * (uses + 2) // size
    assert divergence.shares(np.array([uses]), np.array([size])).tolist() == [exact]
    row = spark.createDataFrame([(uses, size)], "uses long, size long")
    assert row.select(divergence.share(row["uses"], row["size"])).first()[0] == exact


def brute_phrases(rows, least, most, inside, ranks):
    counts, totals = defaultdict(Counter), Counter()
    for row in rows:
        text = "".join(c.lower() if c < "\x80" else c for c in row.text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            lang = "und" if row.lang is None else row.lang
            totals[lang] += len(words)
            for size in range(1, most + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        candidates, worst = {p: a for p, a in f.items() if len(p) > 1 and a >= least}, Counter()
        for phrase, a in candidates.items():
            for size in range(2, len(phrase)):
                for at in range(len(phrase) - size + 1):
                    inner = phrase[at : at + size]
                    worst[inner] = max(worst[inner], a)
        scored = []
        for phrase, a in candidates.items():
            if phrase in worst and 100 * worst[phrase] >= inside * a:
                continue
            score, _, left, right = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        found += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score) for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:ranks], 1)]
    return sorted(found)


@pytest.mark.parametrize(("most", "ranks", "small"), [(3, 2000, False), (4, 7, True)])
def test_phrases_equal_their_definition(made_up_docs, monkeypatch, most, ranks, small):
    if small:  # many hash partitions, and texts in many parts
        monkeypatch.setattr(phrases, "TEXT_BYTES", 1 << 14)
        monkeypatch.setattr(phrases, "WORDS_AT_ONCE", 500)
    found = sorted(map(tuple, phrases.collocations(made_up_docs, 10, most, 50, ranks).collect()))
    assert found == brute_phrases(made_up_docs.collect(), 10, most, 50, ranks)


def test_summaries_keep_every_frequent_key(monkeypatch):
    monkeypatch.setattr(phrases, "MERGED_AT_ONCE", 50)
    rng = np.random.default_rng(2)
    keys = np.concatenate([rng.integers(0, 2**32, 20_000), np.repeat(np.arange(40), 10)]).astype(np.uint32)
    rng.shuffle(keys)
    summary = phrases.Summary(len(keys) // 10 + 1)
    for some in np.array_split(keys, 90):
        summary.add(*np.unique(some, return_counts=True))
    assert summary.lost and set(range(40)) <= set(summary.frequent(10).tolist())
    assert len(summary.keys) <= summary.counters


def test_tables_without_words(spark, made_up_docs):
    none = made_up_docs.limit(0)
    assert divergence.audited(none).count() == 0 and phrases.collocations(none).count() == 0
    empty = made_up_docs.where("text is null")
    assert phrases.collocations(empty).count() == 0
    assert {(r.lang, r.part, r.value) for r in divergence.audited(empty.union(none)).collect()} <= {("fr", "pair", 0), ("en", "pair", 0)}
