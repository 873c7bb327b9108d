"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and works on all that the one before it kept. Its result
is written to the session's shared work folder and read again, so a lost executor repeats only tasks
of the current stage.

The stages lower the session's setting for rows in an Arrow batch. Whole texts are long, and the memory
that their batches take outside the JVM's heap is not given back.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailygrid.llm import fast_sketch, jobs, language, mixing, severity
from dailygrid.llm.tables import free_name, read, saved

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
BATCH_SETTING, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 1_000
# Executors still hold what earlier stages made them take, so packing has less memory than it would have alone.
REMEMBERED_PARTS = 100_000
FILE_BITS = 40  # a row's number has its file above so many bits, and its place in the file below


def _in_small_batches(stage: Stage) -> Stage:
    """The stage, with at most BATCH_ROWS texts going to a Python worker at once."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        if not 0 < int(spark.conf.get(BATCH_SETTING)) <= BATCH_ROWS:
            spark.conf.set(BATCH_SETTING, BATCH_ROWS)
        return stage(spark, docs, tables_dir)

    return run_stage


@_in_small_batches
def identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told; those without any letters go."""
    model = jobs.language_model(docs)
    return _where(docs, lambda rows, own: language.identify(rows, model, carried=own), F.col("lang_pred") != language.UNKNOWN)


@_in_small_batches
def civil(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that aren't toxic."""
    model = jobs.severity_model(spark, tables_dir)
    return _where(docs, lambda rows, own: severity.severities(rows, model, carried=own), ~F.col("toxic"))


@_in_small_batches
def distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles, similarity of 0.8 or more.

    Rows are told apart by their text alone, so doc_id may be null or repeated. The smallest doc_id
    of a group stays.
    """
    rows, number = _numbered(docs)
    found = fast_sketch.near_duplicates(rows.select(F.col(number).alias("doc_id"), "text"))
    found = found.select(F.col("doc_id").alias(number), "component_id").join(rows.select(number, "doc_id"), number)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", number))[number]
    kept = found.groupBy("component_id").agg(first.alias(number)).select(number)
    return rows.join(kept, number, "left_semi").select(*docs.columns)


@_in_small_batches
def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The texts that a mix of the sources by weight takes; some are repeated, some cut."""
    rows, number = _numbered(docs)
    documents, _ = mixing.mixed(rows, jobs.source_weights(docs), number=number)
    taken = mixing.taken_texts(rows, documents, number=number).select(*docs.columns)
    return taken.withColumn("n_chars", F.length("text").cast("long"))


@_in_small_batches
def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the texts, with their places in training sequences."""
    return jobs.packed(docs, remembered_parts=REMEMBERED_PARTS)


STAGES = [
    ("language", identified),
    ("toxicity", civil),
    ("near duplicates", distinct),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows with a distinct number each, which every later read gives them again, and its column.

    Rows of stored tables are numbered by their files and their places in them, so that no text is
    copied. The list of files passes through Spark's driver. Any other rows are stored first.
    """
    number = free_name("row_number", docs.columns)
    file = free_name("file", [*docs.columns, number])
    try:
        place = docs.metadataColumn("_metadata")
        placed = docs.select("*", place["file_path"].alias(file), place["row_index"].alias(number))
    except AnalysisException:
        placed = None
    if placed is not None:
        files = [row[0] for row in placed.select(file).distinct().orderBy(file).collect()]
        first = free_name("first", placed.columns)
        firsts = docs.sparkSession.createDataFrame([(name, i << FILE_BITS) for i, name in enumerate(files)], f"{file} string, {first} long")
        rows = placed.join(F.broadcast(firsts), file).select(*docs.columns, (F.col(first) + F.col(number)).alias(number))
        if rows.groupBy(number).agg(F.count("*").alias("n")).where("n > 1").isEmpty():
            return rows, number
    return saved(docs.withColumn(number, F.monotonically_increasing_id()), "numbered"), number


def _where(docs: DataFrame, judge: Callable[[DataFrame, list[str]], DataFrame], keeps: Column) -> DataFrame:
    """The rows of `docs` whose text `judge` finds to be worth keeping, without moving them."""
    own = [f"column_{i}" for i in range(len(docs.columns))]
    rows = docs.toDF(*own).withColumn("text", F.col(own[docs.columns.index("text")]))
    return judge(rows, own).where(keeps).select(*own).toDF(*docs.columns)
