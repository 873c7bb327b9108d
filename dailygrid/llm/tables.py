"""Tables of the training-data jobs: reading inputs and cutting long lineages.

Intermediate results are written as Parquet under the session's shared work folder, so a lost
executor costs only the tasks it ran and later steps see real file sizes when Spark plans joins.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dailygrid.sources.tables import table_path
from dailygrid.storage import run_folder


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def saved(rows: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Write `rows` to a new shared folder and read them back. `options` are those of the Parquet writer."""
    folder = run_folder(rows.sparkSession, purpose)
    rows.write.options(**options).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in `folder`, which defaults to the setting TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def free_name(name: str, columns: list[str]) -> str:
    """`name`, made longer until no column is called so, whatever the case of its letters."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name
