"""Delivery of line-protocol points to a time-series store.

A delivery first writes its requests, gzip-compressed bodies of at most
``batch_size`` lines, to an outbox on the shared file system, and then sends
them from the executors. What is in the outbox is sent until the store has taken
it: a failed request is repeated, a failed job goes on where its outbox is. The
store overwrites a point with the same measurement, tags and timestamp, so a
request that arrives twice does no harm.
"""

from __future__ import annotations

import gzip
import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricweave.functions.lineproto import parsed_line, render_line
from metricweave.sinks.versioned import batch_committed, last_batch, read_batch, write_batch

_POINT = ["measurement", "id", "ts_ms", "field"]
Transport = Callable[[str, bytes], None]  # takes a request's name and its gzip-compressed lines; raises if it fails


def http_transport(url: str, headers: dict[str, str] | None = None, timeout_s: float = 30) -> Transport:
    """Posts to ``url``; credentials go in ``headers``."""

    def post(name: str, body: bytes) -> None:
        import urllib.request

        sent = {"Content-Type": "text/plain; charset=utf-8", "Content-Encoding": "gzip", **(headers or {})}
        with urllib.request.urlopen(urllib.request.Request(url, data=body, headers=sent, method="POST"), timeout=timeout_s) as response:
            if response.status >= 300:
                raise RuntimeError(f"point store answered {response.status}")

    return post


def file_transport(folder: str) -> Transport:
    """Puts each request in a file of its own under a shared ``folder`` (a path or URI), from where a store can load it."""
    folder = folder.replace("file:/", "file:///", 1) if folder.startswith("file:/") and not folder.startswith("file://") else folder

    def put(name: str, body: bytes) -> None:
        from pyarrow import fs

        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        with system.open_output_stream(f"{path}/{name}.txt.gz", compression=None) as out:
            out.write(body)

    return put


def latest_points(points: DataFrame) -> DataFrame:
    """measurement, id, ts_ms, field, value, last_seq: of each point the value that was written last.

    ``points`` has seq, measurement, ts_ms, a tag id and one field. A field that
    is null or not finite isn't written. An empty id is no tag.
    """
    rows = points.select("seq", "measurement", F.nullif(F.col("tags")["id"], F.lit("")).alias("id"), "ts_ms", F.explode("fields").alias("field", "value"))
    rows = rows.where(F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") != float("inf")))
    return rows.groupBy(*_POINT).agg(F.max_by("value", "seq").alias("value"), F.max("seq").alias("last_seq"))


def point_requests(points: DataFrame, batch_size: int = 2000) -> DataFrame:
    """Requests (name, points, body) with at most ``batch_size`` of the ``latest_points`` each."""
    tags = F.when(F.col("id").isNotNull(), F.create_map(F.lit("id"), F.col("id"))).otherwise(F.create_map().cast("map<string,string>"))
    lines = points.select(render_line(F.col("measurement"), tags, F.create_map("field", "value"), F.col("ts_ms")).alias("line"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, waiting = TaskContext.get().partitionId(), 0, []

        def request(some: list[str]) -> pa.RecordBatch:
            return pa.record_batch({"name": [f"{task:05d}-{number:06d}"], "points": pa.array([len(some)], pa.int32()), "body": [gzip.compress(("\n".join(some) + "\n").encode(), mtime=0)]})

        for batch in batches:
            waiting += batch["line"].to_pylist()
            while len(waiting) >= batch_size:
                yield request(waiting[:batch_size])
                waiting, number = waiting[batch_size:], number + 1
        if waiting:
            yield request(waiting)

    return lines.mapInArrow(pack, "name string, points int, body binary")


class PointDelivery:
    """Deliveries to one store, numbered one after the other, with their records under ``root``.

    A request that fails is tried ``attempts`` times in all, with a pause that
    doubles from ``pause_s``.
    """

    def __init__(self, spark: SparkSession, root: str, transport: Transport, batch_size: int = 2000, attempts: int = 6, pause_s: float = 0.5):
        self.spark, self.root, self.transport = spark, root.rstrip("/"), transport
        self.batch_size, self.attempts, self.pause_s = batch_size, attempts, pause_s

    def send(self, points: DataFrame, number: int) -> None:
        """Deliver ``latest_points`` as delivery ``number``, or what its outbox already holds; once only."""
        if batch_committed(self.spark, f"{self.root}/sent", number):
            return
        if not batch_committed(self.spark, f"{self.root}/outbox", number):
            write_batch(point_requests(points, self.batch_size), f"{self.root}/outbox", number)
        transport, attempts, pause_s = self.transport, self.attempts, self.pause_s

        def post(requests) -> None:
            for request in requests:
                for attempt in range(attempts):
                    try:
                        transport(f"{number:09d}-{request['name']}", bytes(request["body"]))
                        break
                    except Exception:
                        if attempt + 1 == attempts:
                            raise
                        time.sleep(pause_s * 2**attempt)

        requests = read_batch(self.spark, f"{self.root}/outbox", number)
        requests.foreachPartition(post)
        write_batch(requests.agg(F.count("*").alias("requests"), F.sum("points").alias("points")), f"{self.root}/sent", number)

    def update(self, points: DataFrame) -> int:
        """Deliver what the store doesn't have yet of all ``latest_points``; returns the delivery's number.

        ``planned/`` holds what a delivery is about to send and ``known/`` all that
        was delivered. A delivery that was broken off is completed first.
        """
        last = last_batch(self.spark, f"{self.root}/known")
        number = 0 if last is None else last + 1
        if batch_committed(self.spark, f"{self.root}/planned", number):
            self._complete(number)
            number += 1
        if number:
            known = read_batch(self.spark, f"{self.root}/known", number - 1)
            same = [points[c].eqNullSafe(known[c]) for c in _POINT]
            points = points.join(known, [*same, known["last_seq"] >= points["last_seq"]], "left_anti")
        write_batch(points, f"{self.root}/planned", number)
        self._complete(number)
        return number

    def _complete(self, number: int) -> None:
        points = read_batch(self.spark, f"{self.root}/planned", number)
        self.send(points, number)
        if number:
            points = points.unionByName(read_batch(self.spark, f"{self.root}/known", number - 1))
            points = points.groupBy(*_POINT).agg(F.max_by("value", "last_seq").alias("value"), F.max("last_seq").alias("last_seq"))
        write_batch(points, f"{self.root}/known", number)


def delivered_points(spark: SparkSession, root: str) -> DataFrame:
    """All that deliveries under ``root`` have sent: the columns of ``latest_points``."""
    return read_batch(spark, f"{root}/known", last_batch(spark, f"{root}/known"))


def stored_points(spark: SparkSession, folder: str) -> DataFrame:
    """measurement, id, ts_ms, field, value of a store that has loaded the files of ``file_transport`` in order."""
    number = F.coalesce(F.regexp_extract(F.input_file_name(), "([0-9]{9})-[^/]*$", 1).try_cast("long"), F.lit(-1)).alias("number")
    read = spark.read.schema("line string").text(folder).select(number, parsed_line(F.col("line")).alias("point"))
    # An inner explode would first filter by the fields, and for that parse each line once more.
    points = read.select("number", "point.measurement", F.try_element_at("point.tags", F.lit("id")).alias("id"), "point.ts_ms", F.explode_outer("point.fields").alias("field", "value"))
    return points.where("field IS NOT NULL").groupBy(*_POINT).agg(F.max_by("value", "number").alias("value"))
