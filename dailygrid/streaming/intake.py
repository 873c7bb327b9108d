"""Verdicts for CSV drops as they land in a folder, each file judged once across restarts.

The file stream source records in its checkpoint which files it has handed
out, so every file reaches exactly one micro-batch, also after a restart.  Each
micro-batch judges its files with the batch intake (header binding and strict
typing) and publishes their verdicts as a version named by the batch id, so a
replayed batch is not judged twice.  Rejected files are recorded with their bad
values in a quarantine table; nothing is moved or deleted.  File streams pass over
empty files, so these are judged when the stream has caught up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailygrid.plans.intake import drop_errors
from dailygrid.plans.publish import publish, published_versions, version_name
from dailygrid.sources.csv import decoded, file_verdicts, list_files


def stream_drop_verdicts(
    spark: SparkSession,
    folder: str,
    kind: str,
    root: str,
    files_per_batch: int = 1_000,
    multi_line: bool = True,
) -> str:
    """Judge every file landing in ``folder`` (all of one kind); results under ``root``.

    Files without line ends inside fields (``multi_line=False``) are split among tasks.  Every
    micro-batch takes seconds beside reading its files, however few they are, and its paths and
    verdicts pass through the driver: ``files_per_batch`` bounds these.
    """
    verdicts_root, quarantine_root = f"{root}/verdicts", f"{root}/quarantine"
    # Only what earlier runs published can be published already, by a batch that was stopped.
    judged, quarantined = (
        {v.split("-")[0] for v in published_versions(spark, r)} for r in (verdicts_root, quarantine_root)
    )
    landed = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        .text(folder)
        .select(decoded(F.col("_metadata.file_path")).alias("file_path"))
    )

    def judge(batch: DataFrame, batch_id: int) -> None:
        name = version_name(batch_id + 1)

        # One row per file of this micro-batch, bounded by files_per_batch.
        paths = sorted(r["file_path"] for r in batch.distinct().collect())
        if not paths:
            return
        # Collected, so that the files are read once for all uses of their verdicts.
        verdicts = file_verdicts(spark, paths, kind, True, multi_line)
        rows = verdicts.collect()
        # Each of the two tables is completed on its own when a stopped batch runs again.
        if name not in judged:
            found = spark.createDataFrame(rows, verdicts.schema).coalesce(1)
            publish(found.drop("file_path"), verdicts_root, version=name)
        bad_paths = sorted(r["file_path"] for r in rows if not r["accepted"])
        if bad_paths and name not in quarantined:
            errors = drop_errors(spark, {kind: bad_paths}, True, (kind,) if multi_line else ())
            publish(errors, quarantine_root, version=name)

    query = (
        landed.writeStream.foreachBatch(judge)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    empty = [path for path, _ in list_files(spark, [folder], only_empty=True)]
    if empty:
        publish(file_verdicts(spark, empty, kind), f"{root}/empty")
    return root


def streamed_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """All verdicts published by a stream run at ``root``, one row per file."""
    found = [f"{root}/verdicts/{v}" for v in published_versions(spark, f"{root}/verdicts")]
    # Each run lists all empty files anew, so only the last list counts.
    found += [f"{root}/empty/{v}" for v in published_versions(spark, f"{root}/empty")[-1:]]
    if not found:
        raise FileNotFoundError(f"{root}: no verdicts yet")
    return spark.read.parquet(*found)
