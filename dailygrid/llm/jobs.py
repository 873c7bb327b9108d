"""The training-data jobs over a folder of stored tables.

Every function takes (spark, tables_dir) and returns one row for each row, pair or group that its
docstring names. Settings are those that the jobs run with in production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailygrid.llm import (
    divergence,
    fast_sketch,
    language,
    mixing,
    packing,
    permutation_index,
    phrases,
    product_quantisation,
    severity,
    token_archive,
    token_counts,
    url_templates,
    wrappers,
)
from dailygrid.llm.tables import read, saved, tokenizer_path
from dailygrid.storage import run_folder

LANGUAGE_PIECES, WORD_VOCABULARY = "byte_bpe_multi_50k.tiktoken", "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)
LOADS, GUESSED_TOKENS = 3, 500
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def held_out() -> F.Column:
    """A fifth of the documents, by id, that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(False))


def language_model(docs: DataFrame) -> language.LanguageModel:
    return language.fit(docs.where(~held_out()), tokenizer_path(LANGUAGE_PIECES))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, and whether the model could learn from it."""
    docs = read(spark, tables_dir, "documents")
    return language.identify(docs, language_model(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest neighbours of every hundredth vector among all others."""
    vectors = read(spark, tables_dir, "embeddings")
    return permutation_index.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def corpus_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, after loading all documents.

    Documents come in several batches. One of them is loaded with a guess at its counts, which are
    revised once they are known; another one is loaded twice and withdrawn once. A commit that is
    repeated changes nothing, so the totals are those of all documents.
    """
    rollup = token_counts.TokenRollup(spark, run_folder(spark, "token-counts"))
    rows = saved(token_counts.counted(read(spark, tables_dir, "documents"), tokenizer_path(WORD_VOCABULARY), WORD_VOCABULARY), "counted")
    batches = [rows.where(F.pmod(F.hash("doc_id"), F.lit(LOADS)) == number) for number in range(LOADS)]
    guessed = batches[0].withColumn("tokens", F.lit(GUESSED_TOKENS).cast("long"))
    rollup.commit("load-0", token_counts.inserts(guessed))
    for number, batch in enumerate(batches[1:], 1):
        rollup.commit(f"load-{number}", token_counts.inserts(batch))
    rollup.commit("counts-of-load-0", token_counts.revisions(guessed, batches[0]))
    rollup.commit("second-copy-of-load-1", token_counts.inserts(batches[1]))
    rollup.commit("withdrawn-copy", token_counts.deletes(batches[1]))
    rollup.commit("load-1", token_counts.inserts(batches[1]))
    return rollup.totals()


def severity_model(spark: SparkSession, tables_dir: str) -> severity.SeverityModel:
    labels = read(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("grade"))
    return severity.fit(severity.sample(read(spark, tables_dir, "documents"), labels))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expected toxicity grade of every document."""
    return severity.severities(read(spark, tables_dir, "documents"), severity_model(spark, tables_dir))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used, by its URL."""
    return url_templates.judged(read(spark, tables_dir, "pages"), URL_RULES)


def duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among the vectors of each label."""
    return product_quantisation.near_duplicates(read(spark, tables_dir, "embeddings"))


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights 5, 2 and 1 in turn, for the sources in the order of their names, null last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weights = F.array(*map(F.lit, SOURCE_WEIGHTS))
    return docs.select("source").distinct().withColumn("weight", F.get(weights, F.pmod(place, F.lit(len(SOURCE_WEIGHTS)))))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    docs = read(spark, tables_dir, "documents")
    return mixing.mixed(docs, source_weights(docs))[0].select("doc_id", "size", "source_size", "target", "taken")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packed(read(spark, tables_dir, "documents"))


def packed(docs: DataFrame, **options: int) -> DataFrame:
    """`options` are those of `packing.pack`."""
    pieces = packing.pack(docs, tokenizer_path(WORD_VOCABULARY), **options)
    length = F.floor(F.octet_length("ids") / 4)
    return pieces.select("doc_id", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, and its length."""
    return wrappers.main_text(read(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share at least 85 % of their three-word shingles, directly or through others."""
    return fast_sketch.near_duplicates(read(spark, tables_dir, "documents"), words=3, percent=85)


def archived_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to a token archive and list what it holds: place, length and checksum of each."""
    folder = run_folder(spark, "token-archive")
    token_archive.write(read(spark, tables_dir, "documents"), tokenizer_path(WORD_VOCABULARY), folder)
    length = F.floor(F.octet_length("ids") / 4)
    return token_archive.read(spark, folder).select("doc_id", "start", length.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each apart."""
    return divergence.audited(read(spark, tables_dir, "documents"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words occur together far more often than apart."""
    return phrases.collocations(read(spark, tables_dir, "documents"))
