"""Readers of the corpus tables, and tables written once for several later reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricweave.session import run_folder
from metricweave.sources.tables import table_path


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(table_path(folder, "documents"))


def unused_name(name: str, columns: list[str]) -> str:
    """``name``, with as many underscores as it takes to differ from all of ``columns``."""
    while name.lower() in map(str.lower, columns):
        name += "_"
    return name


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint folder, and read from there.

    What follows reads the files: nothing is computed twice, and a lost
    executor costs only its running tasks.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
