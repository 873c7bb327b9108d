"""Token archives: exact round trips, reading from checkpoints and damaged blocks."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dailygrid.llm import jobs, token_archive
from dailygrid.llm.tables import tokenizer_path


@pytest.mark.parametrize(("tokens", "kinds"), [(1, 1), (5000, 1), (7, 3), (70_001, 300), (40_000, 40_000)])
def test_blocks_come_back(tokens, kinds):
    rng = np.random.default_rng(tokens)
    block = np.minimum(rng.zipf(1.3, tokens), kinds).astype(np.uint32) * 7
    table = token_archive.FrequencyTable.fitted(*np.unique(block, return_counts=True))
    coded = table.encoded(block, 16, 20)
    assert (table.decoded(*coded, tokens, 0, 16, 20) == block).all()
    assert len(coded[2]) == -(-tokens // 320)
    last = len(coded[2]) - 1
    assert (table.decoded(*coded, tokens, last, 16, 20) == block[last * 320 :]).all()


def test_code_is_near_the_entropy():
    block = np.random.default_rng(1).geometric(0.1, 200_000).astype(np.uint32)
    ids, counts = np.unique(block, return_counts=True)
    share = counts / len(block)
    words, _, _ = token_archive.FrequencyTable.fitted(ids, counts).encoded(block)
    assert 8 * len(words) < 1.02 * len(block) * -(share * np.log2(share)).sum()


def test_archive_has_every_document_in_order(spark, tmp_path):
    # Texts made up for the test: null, empty, very long and repeated ones.
    texts = [None, "", " \n", "one", "Two words.", "x" * 50_000, "a b. " * 30_000, *(f"text {i} of many" for i in range(200))]
    rows = [((i * 37) % 1000, t, "extra") for i, t in enumerate(texts)] + [(None, "one", None), (None, None, None), (0, "again", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string").repartition(6)
    path, folder = tokenizer_path(jobs.WORD_VOCABULARY), str(tmp_path / "archive")
    token_archive.write(docs, path, folder, block_tokens=1000)
    found = token_archive.read(spark, folder).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(path)
    expected = sorted(((-1 if i is None else i), [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for i, t, _ in rows)
    ids = [np.frombuffer(r.ids, "<u4").tolist() for r in found]
    assert sorted((-1 if r.doc_id is None else r.doc_id, i) for r, i in zip(found, ids, strict=True)) == expected
    assert [r.doc_id is None for r in found[:2]] == [True, True] and [r.doc_id for r in found[2:]] == sorted(r.doc_id for r in found[2:])
    assert [r.start for r in found] == np.cumsum([0, *map(len, ids[:-1])]).tolist()

    broken = spark.read.parquet(f"{folder}/blocks").withColumn("checksum", F.col("checksum") + 1)
    for name in ("table", "parts"):
        spark.read.parquet(f"{folder}/{name}").write.parquet(str(tmp_path / "broken" / name))
    broken.write.parquet(str(tmp_path / "broken" / "blocks"))
    with pytest.raises(Exception, match="is damaged"):
        token_archive.read(spark, str(tmp_path / "broken")).count()


def test_archive_of_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_archive.write(docs, tokenizer_path(jobs.WORD_VOCABULARY), str(tmp_path / "none"))
    assert token_archive.read(spark, str(tmp_path / "none")).count() == 0


def test_digests_of_stored_documents(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    found = jobs.archived_tokens(spark, tables).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(tokenizer_path(jobs.WORD_VOCABULARY)), 0
    docs = spark.read.parquet(f"{tables}/documents.parquet").orderBy("doc_id").collect()
    for row, doc in zip(found, docs, strict=True):
        ids = np.array([*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row) == (doc.doc_id, start, len(ids), zlib.crc32(ids))
        start += len(ids)
