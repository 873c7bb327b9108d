"""Token counts by source, language and tokenizer version, kept up to date by signed changes.

A store is a folder of committed batches. A batch holds only sums: how many documents and tokens
it adds to each group or takes from it. Totals are the sums over all batches, so inserts, deletes
and revised counts may come in any order. A batch is visible once its folder is complete. Committing
a batch id again changes nothing, so a job that failed half-way can simply run again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailygrid.llm.shingles import sliced
from dailygrid.llm.tokens import text_tokenizer

GROUP = ["source", "lang", "tokenizer"]
BATCH = T.StructType([*(T.StructField(c, T.StringType()) for c in GROUP), T.StructField("documents", T.LongType()), T.StructField("tokens", T.LongType())])


def counted(docs: DataFrame, vocabulary: str, version: str) -> DataFrame:
    """doc_id, source, lang, tokenizer and tokens for every row; a null text has no tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = text_tokenizer(vocabulary)
        for batch in sliced(batches, "text"):
            tokens = pa.array([len(tokenizer.ids(t)) // 4 if t else 0 for t in batch["text"].to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["source"], batch["lang"], tokens], ["doc_id", "source", "lang", "tokens"])

    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *(F.col(c).cast("string").alias(c) for c in ("source", "lang", "text")))
    rows = plain.mapInArrow(run, "doc_id long, source string, lang string, tokens long")
    return rows.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), "tokens")


def inserts(rows: DataFrame) -> DataFrame:
    return rows.select(*GROUP, F.lit(1).alias("documents"), "tokens")


def deletes(rows: DataFrame) -> DataFrame:
    """Changes that take back `rows`, which have the counts that were inserted."""
    return rows.select(*GROUP, F.lit(-1).alias("documents"), (-F.col("tokens")).alias("tokens"))


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes for documents whose count, source, language or tokenizer version is another now."""
    return deletes(before).union(inserts(after))


class TokenRollup:
    """Totals in a folder that all executors share."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        self.files = self.root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def committed(self) -> list[str]:
        """The folders of complete batches."""
        if not self.files.exists(self.root):
            return []
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        found = [entry.getPath() for entry in self.files.listStatus(self.root)]
        return sorted(p.toString() for p in found if self.files.exists(path(p, "_SUCCESS")))

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Apply signed changes (GROUP, documents, tokens) once; False if the batch is there already.

        What a failed attempt left behind is replaced. Each batch id has one writer at a time.
        """
        name = f"batch-{batch_id.encode().hex()}"
        if any(p.rsplit("/", 1)[-1] == name for p in self.committed()):
            return False
        sums = changes.groupBy(*GROUP).agg(F.sum("documents").cast("long").alias("documents"), F.sum("tokens").cast("long").alias("tokens"))
        sums.write.mode("overwrite").parquet(f"{self.folder}/{name}")
        return True

    def totals(self) -> DataFrame:
        """source, lang, tokenizer, documents and tokens of groups that have documents."""
        batches = self.committed()
        rows = self.spark.read.schema(BATCH).parquet(*batches) if batches else self.spark.createDataFrame([], BATCH)
        return rows.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0 or tokens <> 0")
