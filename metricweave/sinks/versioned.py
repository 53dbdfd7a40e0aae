"""Append-only tables on any Hadoop-compatible file system.

Nothing here deletes or overwrites. A table is a folder of versions
``<root>/v=<n>-<token>``; a version counts once Spark's committer has written
its ``_SUCCESS`` marker, so a version left half written by a failure is simply
ignored. Readers take the newest committed version. Micro-batch outputs use
the same idea per batch: ``<root>/batch=<id>/<token>``, one committed attempt
per batch is read and a batch already committed is not written again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def _committed_children(spark: SparkSession, root: str, prefix: str) -> list[tuple[str, str]]:
    """(name, full path) of child folders starting with ``prefix`` that hold _SUCCESS."""
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append((name, status.getPath().toString()))
    return out


def child_folders(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Names of all child folders starting with ``prefix``, committed or not."""
    fs, path, _ = _fs(spark, root)
    if not fs.exists(path):
        return []
    return [s.getPath().getName() for s in fs.listStatus(path)
            if s.isDirectory() and s.getPath().getName().startswith(prefix)]


def _version_of(name: str) -> int:
    return int(name[2:].split("-", 1)[0])


def committed_versions(spark: SparkSession, root: str) -> dict[int, str]:
    """version -> path of its committed folder (the first committed one)."""
    out: dict[int, str] = {}
    for name, full in sorted(_committed_children(spark, root, "v=")):
        out.setdefault(_version_of(name), full)
    return out


def version_exists(spark: SparkSession, root: str, version: int) -> bool:
    return version in committed_versions(spark, root)


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    versions = [v for v in committed_versions(spark, root) if before is None or v < before]
    return max(versions) if versions else None


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(committed_versions(spark, root)[version])


def latest_path(spark: SparkSession, root: str) -> str:
    """Folder of the newest committed version (for non-parquet readers)."""
    v = latest_version(spark, root)
    if v is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return committed_versions(spark, root)[v]


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    v = latest_version(spark, root)
    if v is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return read_version(spark, root, v)


def write_version(df: DataFrame, root: str, version: int | None = None, *,
                  partition_by: list[str] | None = None, fmt: str = "parquet",
                  compression: str | None = None) -> int:
    """Write ``df`` as a new version folder (never touching existing ones).

    ``version`` defaults to one above every version folder present, committed
    or not. Returns the version number.
    """
    spark = df.sparkSession
    if version is None:
        existing = [_version_of(n) for n in child_folders(spark, root, "v=")]
        version = max(existing) + 1 if existing else 0
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if compression:
        writer = writer.option("compression", compression)
    writer.format(fmt).save(f"{root.rstrip('/')}/v={version}-{uuid.uuid4().hex[:12]}")
    return version


def batch_committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    return bool(_committed_children(spark, f"{root.rstrip('/')}/batch={batch_id}", ""))


def write_batch(df: DataFrame, root: str, batch_id: int, *, fmt: str = "parquet", compression: str | None = None,
                partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's output as a new attempt folder of that batch."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if compression:
        writer = writer.option("compression", compression)
    writer.format(fmt).save(f"{root.rstrip('/')}/batch={batch_id}/{uuid.uuid4().hex[:12]}")


def read_batch(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """The committed output of one micro-batch."""
    attempts = sorted(_committed_children(spark, f"{root.rstrip('/')}/batch={batch_id}", ""))
    if not attempts:
        raise FileNotFoundError(f"batch {batch_id} not committed under {root}")
    return spark.read.parquet(attempts[0][1])


def last_batch(spark: SparkSession, root: str) -> int | None:
    """The highest number of a committed micro-batch."""
    numbers = sorted((int(name.split("=")[1]) for name in child_folders(spark, root, "batch=")), reverse=True)
    return next((n for n in numbers if batch_committed(spark, root, n)), None)


def committed_batch_paths(spark: SparkSession, root: str) -> list[str]:
    """One committed attempt folder per batch under ``root``."""
    paths = []
    for name in sorted(child_folders(spark, root, "batch=")):
        attempts = sorted(_committed_children(spark, f"{root.rstrip('/')}/{name}", ""))
        if attempts:
            paths.append(attempts[0][1])
    return paths


def read_batches(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """All committed micro-batch outputs under ``root``, each batch once."""
    paths = committed_batch_paths(spark, root)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
        if isinstance(schema, str):
            schema = spark.createDataFrame([], schema).schema
    if not paths:
        if schema is None:
            raise FileNotFoundError(f"no committed batch under {root}")
        return spark.createDataFrame([], schema)
    return reader.parquet(*paths)
