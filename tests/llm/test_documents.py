"""Operators on documents, against brute force, exact round trips and held-out accuracy."""

import itertools
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from dailygrid.llm import fast_sketch, jobs, language, mixing, packing, severity, token_counts
from dailygrid.llm.tables import tokenizer_path

DOCS = "doc_id long, text string, lang string, source string, score double, node string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Texts made up for the test: null, empty, very long, repeated and nearly repeated ones."""
    base = [f"word{i}" for i in range(120)]
    near = [*base[:60], "changed", *base[61:]]
    far = [*base[:60], *(f"other{i}" for i in range(60))]
    texts = [None, "", " \n\t", " ".join(base), " ".join(base).upper(), " ".join(near), " ".join(far), "two words", "Two  words", "one", "x" * 300_000, "a b. " * 20_000]
    rows = [(i, t, "en", "ab"[i % 2], 0.5, "n") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "one", None, None, None, None)], DOCS)


def brute_components(docs, words, percent):
    sets = {}
    for row in docs:
        if row.doc_id is not None:
            parts = (row.text or "").lower().split()
            grams = {tuple(parts[i : i + words]) for i in range(len(parts) - words + 1)} or ({tuple(parts)} if parts else set())
            sets[row.doc_id] = grams
    component = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        both, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
        if either and 100 * both >= percent * either:
            old, new = sorted((component[a], component[b]))[::-1]
            component = {i: new if c == old else c for i, c in component.items()}
    return component, {i: len(s) for i, s in sets.items()}


@pytest.mark.parametrize(("words", "percent", "block_rows"), [(5, 80, 256), (3, 85, 2)])
def test_near_duplicates_equal_brute_force(spark, odd_docs, words, percent, block_rows):
    found = fast_sketch.near_duplicates(odd_docs, words, percent, block_rows=block_rows).collect()
    component, sizes = brute_components(odd_docs.collect(), words, percent)
    assert len(found) == odd_docs.count()
    for row in found:
        if row.doc_id is None:
            assert row.component_id == 9 and not row.kept  # the text of document 9
        else:
            assert (row.component_id, row.n_shingles) == (component[row.doc_id], sizes[row.doc_id])
            assert row.kept == (row.component_id == row.doc_id)


def test_many_near_copies_in_small_blocks(spark):
    rng = np.random.default_rng(3)
    texts = []
    for _ in range(60):
        words = [f"w{i}" for i in range(150)]
        for place in rng.integers(0, 150, rng.integers(0, 9)):
            words[place] = f"edit{rng.integers(1000)}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected, _ = brute_components(docs.collect(), 3, 85)
    found = fast_sketch.near_duplicates(docs, 3, 85, block_rows=8).collect()
    assert {r.doc_id: r.component_id for r in found} == expected


def test_sketches_fill_and_estimate_similarity():
    rng = np.random.default_rng(0)
    shared, one, other = (rng.integers(0, 2**63, n, np.uint64) for n in (800, 100, 100))
    sketch = fast_sketch.sketches([np.concatenate([shared, one]), np.concatenate([shared, other]), shared[:1]], 1000)
    assert (sketch != 2**64 - 1).all()
    assert abs((sketch[0] == sketch[1]).mean() - 0.8) < 0.05


def test_packing_keeps_every_token_once(odd_docs):
    tokenizer = Tokenizer.from_file(tokenizer_path(jobs.WORD_VOCABULARY))
    pieces = packing.pack(odd_docs.coalesce(1), tokenizer_path(jobs.WORD_VOCABULARY), 256, chunk_tokens=1000).collect()
    documents, filled = {}, {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == filled.get(piece.sequence_id, 0)
        filled[piece.sequence_id] = piece.offset + len(piece.ids) // 4
    for piece in sorted(pieces, key=lambda p: p.start):
        documents.setdefault(piece.doc_id, []).append(piece)
    assert max(filled.values()) <= 256 and sum(filled.values()) > 0.98 * 256 * (len(filled) - 1)
    for row in odd_docs.collect():
        if row.doc_id in (3, None):
            continue  # repeated rows and rows without id can't be told apart here
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert b"".join(p.ids for p in documents[row.doc_id]) == ids
        assert {p.doc_tokens for p in documents[row.doc_id]} == {len(ids) // 4}


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(5)
    for _ in range(50):
        places = np.cumsum(rng.integers(1, 6, 12))
        penalties = rng.integers(0, 5, 12)
        cost = dict(zip(places.tolist(), penalties.tolist(), strict=True))

        def total(cuts):
            return sum(12 - (b - a) + cost[b] for a, b in itertools.pairwise(cuts))

        ways = ([0, *some, int(places[-1])] for n in range(12) for some in itertools.combinations(places[:-1].tolist(), n))
        best = min(total(way) for way in ways if max(np.diff(way)) <= 12)
        assert total(packing.best_cuts(places, penalties, 12)) == best


def test_mix_is_near_its_targets_and_repeats(spark, odd_docs):
    weights = spark.createDataFrame([("a", 3), ("b", 1), (None, 1)], "source string, weight int")
    documents, slots = mixing.mixed(odd_docs, weights, block_words=16, shard_slots=64)
    rows = documents.orderBy("row").collect()
    assert len(rows) == odd_docs.count() and all(r.taken <= 3 * r.size for r in rows)
    for source in ("a", "b"):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.02 * own[0].target + 16
    assert slots.agg(F.sum("words")).first()[0] == sum(r.taken for r in rows)
    # Another order and split of the same rows, as on a larger cluster, changes nothing.
    again = mixing.mixed(odd_docs.orderBy(F.desc("doc_id")).repartition(5), weights.orderBy("weight"), block_words=16, shard_slots=64)[0]
    assert sorted(map(str, again.drop("row").collect())) == sorted(map(str, documents.drop("row").collect()))


def test_targets_stop_at_three_times_the_size():
    assert mixing.targets(np.array([10, 1000]), np.array([5.0, 1.0])).tolist() == [30, 980]


def test_shards_of_billions_of_slots_add_up():
    have = np.array([1_900_000_000, 99_000_000, 1_000_000, 0])
    first, before = mixing.shard_counts(have, 3, 8, 250_000_000, 7)
    counts = [mixing.shard_counts(have, shard, 8, 250_000_000, 7)[0] for shard in range(8)]
    assert (sum(counts) == have).all() and all(c.sum() == 250_000_000 for c in counts)
    assert (before == sum(counts[:3])).all() and (first == counts[3]).all()
    assert all(abs(c[2] - 125_000) < 2_500 for c in counts)


def test_permutation_hits_every_index():
    for size in (1, 2, 5, 64, 1000):
        index = np.arange(size)
        assert sorted(mixing.permuted(index, np.full(size, size), np.full(size, 9, np.uint64))) == index.tolist()


def test_taken_texts_have_the_words_that_the_mix_counts(spark):
    docs = spark.createDataFrame([(i, " ".join(f"d{i}w{j}" for j in range(40 * i + 1)), "ab"[i % 2]) for i in range(8)], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("a", 5), ("b", 1)], "source string, weight int")
    documents, _ = mixing.mixed(docs, weights, block_words=8, shard_slots=16)
    counts = {r.doc_id: r.n for r in mixing.taken_texts(docs, documents).groupBy("doc_id").agg(F.sum(F.size(F.split("text", " "))).alias("n")).collect()}
    assert counts == {r.doc_id: r.taken for r in documents.collect() if r.taken}


def test_pipeline_keeps_texts_that_are_no_copies(spark):
    texts = [" ".join(f"d{i}w{j}" for j in range(30)) for i in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (3, texts[3]), (None, texts[4]), (9, texts[5]), (10, None)]
    docs = spark.createDataFrame([(i, t, "a") for i, t in rows], "doc_id long, text string, source string")
    kept = corpus_pipeline.distinct(spark, docs, "")
    expected = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (3, texts[3]), (8, texts[4]), (9, texts[5]), (10, None)]
    assert sorted(map(str, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(map(str, expected))
    taken = corpus_pipeline.mixed(spark, kept, "").collect()
    assert sorted(map(str, ((r.doc_id, r.text) for r in taken))) == sorted(map(str, expected[:-1]))


def test_every_stage_handles_odd_and_empty_tables(spark, tmp_path):
    """Extra columns have the names that the stages use themselves."""
    text = "the cat is in the house with the children and the dogs sleep all day long near the door"
    rows = [(1, text, "en", "a"), (2, text, "en", "b"), (3, None, None, None), (4, "", "en", "a"), (5, text[::-1], "en", None), (None, "one more text of words", "en", "a")]
    docs = spark.createDataFrame([(*r, 0, "s", 1, "p") for r in rows], "doc_id long, text string, lang string, source string, n_chars long, spans string, row_number int, print string")
    labels = spark.createDataFrame([(1, 0), (5, 0), (99, 1)], "doc_id long, toxic int")
    for name, table in (("full", docs), ("none", docs.limit(0))):
        table.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        found = table
        for stage, work in corpus_pipeline.STAGES[:-1]:
            found = work(spark, found, f"{tmp_path}/{name}")
            assert found.columns == docs.columns, stage
            if stage == "language" and name == "full":
                assert {r.doc_id for r in found.collect()} == {1, 2, 5, None}
            if stage == "near duplicates" and name == "full":
                assert {r.doc_id for r in found.collect()} == {1, 5, None}
        pieces = corpus_pipeline.run(spark, f"{tmp_path}/{name}").collect()
        assert {p.doc_id for p in pieces} == ({1, 5, None} if name == "full" else set())


def test_language_of_held_out_documents(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    found = jobs.document_languages(spark, tables).join(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held_out = found.where("held_out").collect()
    assert len(held_out) > 100 and np.mean([r.lang == r.lang_pred for r in held_out]) > 0.97
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in found.collect())


def test_segmentations_add_up(spark, odd_docs):
    path = tokenizer_path(jobs.LANGUAGE_PIECES)
    hashes, numbers, unused = language.vocabulary(path)
    chances = np.full((unused + 1, 1), 0.01)
    chances[-1] = 0
    cut = language.Segmentations([b"then", b"a"], path)
    known = {(start, size + 1) for size in range(len(cut.pieces)) for start in range(4) if cut.pieces[size, start, 0] != unused}
    ways = [1.0, 0, 0, 0, 0]
    for end in range(1, 5):
        ways[end] = sum(ways[start] * 0.01 for start in range(end) if (start, end - start) in known)
    assert np.allclose(cut.whole(chances)[:, 0], [ways[4], 0.01])
    model = language.fit(odd_docs, path)
    rows = {r.doc_id: r for r in language.identify(odd_docs, model).collect()}
    assert [rows[i].lang_pred for i in (0, 1, 2, 3)] == ["und", "und", "und", "en"]


def test_long_texts_are_learned_and_number_signs_are_no_letters(spark):
    # Made-up texts: all French ones are long, and one of them has many copies.
    french = [f"{i} " + "le chat est dans la maison avec les enfants " * 700 for i in range(20)]
    english = [f"{i} the cat is in the house with the children" for i in range(20)]
    docs = spark.createDataFrame([*((t, "fr") for t in french + french[:1] * 30), *((t, "en") for t in english)], "text string, lang string")
    model = language.fit(docs, tokenizer_path(jobs.LANGUAGE_PIECES))
    odd = spark.createDataFrame([(1, "les enfants dans la maison"), (2, "the children in the house"), (3, "½ ② 12 Ⅷ _"), (4, "½ the")], "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, r.score > 0) for r in language.identify(odd, model).collect()}
    assert found == {1: ("fr", True), 2: ("en", True), 3: ("und", False), 4: ("en", True)}


def test_severity_learns_from_a_bounded_sample_of_ids(spark):
    docs = spark.createDataFrame([(i % 90, f"text {i}") for i in range(100)] + [(None, "text")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)] + [(None, 1), (5, None)], "doc_id long, grade int")
    assert severity.sample(docs, labels).count() == 90
    few = severity.sample(docs, labels, 7)
    assert 7 <= few.count() <= 14 and sorted(map(str, few.collect())) == sorted(map(str, severity.sample(docs.repartition(9), labels, 7).collect()))


def test_severity_on_made_up_insults(spark):
    # The insults are made up for the test.
    clean, rude = "the sun is out and all is well", "you are a zorp"
    rows = [(f"{i} " + (clean if i % 4 else f"{clean} {rude}" + " glarb" * (i % 8 == 0)), 0 if i % 4 else 1 + (i % 8 == 0)) for i in range(400)]
    model = severity.fit(spark.createDataFrame(rows, "text string, grade int"))
    docs = spark.createDataFrame([(1, clean), (2, f"{clean} zorp you are a"), (3, f"{rude} glarb"), (4, None), (5, ""), (6, clean * 2000)], "doc_id long, text string")
    found = {r.doc_id: r for r in severity.severities(docs, model).collect()}
    assert [found[i].toxic for i in range(1, 7)] == [False, True, True, False, False, False]
    assert found[3].severity > found[2].severity > found[1].severity
    assert (np.diff(model.thresholds) > 0).all()


def test_token_totals_follow_signed_changes(spark, odd_docs, tmp_path):
    rows = token_counts.counted(odd_docs, tokenizer_path(jobs.WORD_VOCABULARY), "v1")
    rollup = token_counts.TokenRollup(spark, str(tmp_path / "totals"))
    assert rollup.totals().count() == 0
    assert rollup.commit("first", token_counts.inserts(rows))
    assert not rollup.commit("first", token_counts.inserts(rows))
    gone, changed = rows.where("doc_id = 5"), rows.where("doc_id = 6")
    assert rollup.commit("second", token_counts.deletes(gone).union(token_counts.revisions(changed, changed.withColumn("tokens", F.lit(7)))))
    left = rows.where("doc_id is null or doc_id <> 5").withColumn("tokens", F.expr("if(doc_id = 6, 7, tokens)"))
    expected = left.groupBy("source", "lang", "tokenizer").agg(F.count("*").alias("documents"), F.sum("tokens").alias("tokens"))
    assert sorted(map(str, rollup.totals().collect())) == sorted(map(str, expected.collect()))


def test_empty_tables(spark, odd_docs):
    none = odd_docs.limit(0)
    assert severity.sample(none, spark.createDataFrame([(1, 0)], "doc_id long, grade int")).count() == 0
    model = language.fit(none, tokenizer_path(jobs.LANGUAGE_PIECES))
    assert language.identify(none, model).count() == 0
    assert {r.lang_pred for r in language.identify(odd_docs, model).collect()} == {"und"}
    assert severity.severities(none, severity.fit(none.withColumn("grade", F.lit(0)))).count() == 0
    assert fast_sketch.near_duplicates(none).count() == 0
    assert packing.pack(none, tokenizer_path(jobs.WORD_VOCABULARY)).count() == 0
    assert mixing.mixed(none, jobs.source_weights(none))[0].count() == 0
