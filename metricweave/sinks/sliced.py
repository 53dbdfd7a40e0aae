"""Tables whose next version rewrites only the slices that change.

Every row belongs to a slice, a whole number such as an hour or the hash of a
key. An index names the folder that holds each slice; a new version writes the
changed slices to new folders and refers to the old ones for the rest. A version
counts once its index is committed, so a run that fails midway changes nothing.
The index has one row per slice and passes through the driver, like any list of
files. One writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metricweave.sinks.versioned import child_folders, committed_versions, latest_version, read_latest, write_version

Index = dict[int, str]


class SlicedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | str):
        columns = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.spark, self.root = spark, root.rstrip("/")
        self.schema = T.StructType([*columns.fields, T.StructField("slice", T.LongType())])

    @property
    def version(self) -> int | None:
        return latest_version(self.spark, f"{self.root}/index")

    def index(self) -> Index:
        """slice -> its folder below ``data/``, in the newest version."""
        return {} if self.version is None else dict(map(tuple, read_latest(self.spark, f"{self.root}/index").collect()))

    def read(self, slices: Iterable[int] | None = None, index: Index | None = None) -> DataFrame:
        """The rows of the given slices, or of all, with their ``slice``."""
        index = self.index() if index is None else index
        folders = sorted(index[s] for s in (index if slices is None else index.keys() & set(slices)))
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        data = f"{self.root}/data"
        rows = self.spark.read.schema(self.schema).option("basePath", data).parquet(*[f"{data}/{f}" for f in folders])
        return rows.select(*self.schema.names)

    def write(self, rows: DataFrame, slices: Iterable[int]) -> Index:
        """Write ``rows``, the new content of ``slices``; returns the index to commit.

        A large slice is spread over several tasks, and small ones share a task.
        """
        data = f"{self.root}/data"
        number = write_version(rows.select(*self.schema.names).hint("rebalance", F.col("slice")), data, partition_by=["slice"])
        folder = committed_versions(self.spark, data)[number]
        replaced = set(slices)
        index = {s: f for s, f in self.index().items() if s not in replaced}
        names = child_folders(self.spark, folder, "slice=")
        return index | {int(name.split("=")[1]): f"{folder.rsplit('/', 1)[1]}/{name}" for name in names}

    def commit(self, index: Index, version: int | None = None) -> None:
        entries = self.spark.createDataFrame(sorted(index.items()), "slice long, folder string")
        write_version(entries.coalesce(1), f"{self.root}/index", version)
