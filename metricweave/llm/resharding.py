"""Spread a corpus over another number of shards, moving as few bytes as possible."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metricweave.llm.tables import staged, unused_name

Layout = dict[int, str]  # the folder of each shard
_OVERHEAD = 16  # bytes that a document takes besides its text
_GRAIN = 200  # blocks to a shard, about


def cheapest_transfers(supply: np.ndarray, room: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """How much to send from each supplier to each receiver at the least total cost: a minimum-cost flow.

    Again and again the cheapest way from a supplier with something left to a
    receiver with room is filled; a way may take back what was sent before. All
    of ``supply`` is sent, or as much as there is room for.
    """
    supply, room = np.array(supply, np.int64), np.array(room, np.int64)
    sent = np.zeros(cost.shape, np.int64)
    while supply.any() and room.any():
        out, back = np.where(supply > 0, 0.0, np.inf), np.full(len(supply), -1)
        into, source = np.full(len(room), np.inf), np.full(len(room), -1)
        while True:  # a tie changes nothing, so that no way runs in a circle
            ways = out[:, None] + cost
            nearer = ways.min(axis=0) < into - 1e-9
            into, source = np.where(nearer, ways.min(axis=0), into), np.where(nearer, ways.argmin(axis=0), source)
            returns = np.where(sent > 0, into - cost, np.inf)
            nearer = returns.min(axis=1) < out - 1e-9
            if not nearer.any():
                break
            out, back = np.where(nearer, returns.min(axis=1), out), np.where(nearer, returns.argmin(axis=1), back)
        end = np.where(room > 0, into, np.inf).argmin()
        path, j = [], end
        while True:
            i = source[j]
            path.append((i, j, back[i]))
            if back[i] < 0:
                break
            j = back[i]
        most = min(supply[i], room[end], *[sent[i, b] for i, _, b in path if b >= 0])
        for i, j, b in path:
            sent[i, j] += most
            if b >= 0:
                sent[i, b] -= most
        supply[path[-1][0]] -= most
        room[end] -= most
    return sent


def place_blocks(owner: np.ndarray, sizes: np.ndarray, shards: int) -> np.ndarray:
    """The new shard of each block, given its old one: near equal sizes, few bytes moved.

    A block larger than a shard's fair share has a shard to itself, its own if it
    can. The others follow the cheapest flow of bytes between shards, the largest
    first, each to where most is still to go. What whole blocks leave uneven is
    evened out by single moves from the fullest to the emptiest shard.
    """
    place, free, rest = np.full(len(sizes), -1), np.ones(shards, bool), np.ones(len(sizes), bool)
    order = np.argsort(-sizes, kind="stable")
    for block in order:
        if free.sum() < 2 or sizes[block] <= sizes[rest].sum() / free.sum():
            break
        place[block] = owner[block] if owner[block] < shards and free[owner[block]] else np.flatnonzero(free)[-1]
        free[place[block]] = rest[block] = False
    olds = int(owner.max(initial=-1)) + 1
    supply = np.bincount(owner[rest], sizes[rest], minlength=olds).astype(np.int64)
    room = np.where(free, -(-int(sizes[rest].sum()) // free.sum()), 0)
    left = cheapest_transfers(supply, room, (np.arange(olds)[:, None] != np.arange(shards)).astype(float)).astype(float)
    left[:, ~free] = -np.inf
    for block in order[rest[order]]:
        place[block] = left[owner[block]].argmax()
        left[owner[block], place[block]] -= sizes[block]
    load = np.where(free, np.bincount(place[rest], sizes[rest], minlength=shards), np.nan)
    while rest.any():
        full, empty = np.nanargmax(load), np.nanargmin(load)
        gap = load[full] - load[empty]
        here = np.flatnonzero(rest & (place == full) & (sizes < gap))
        if not len(here):
            break
        block = here[np.abs(sizes[here] - gap / 2).argmin()]
        place[block] = empty
        load[full] -= sizes[block]
        load[empty] += sizes[block]
    return place


def document_bytes(text: Column) -> Column:
    """What a document takes of a shard: its text in UTF-8, none if null, and a fixed overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + _OVERHEAD


def write_layout(docs: DataFrame, shard: str, folder: str) -> Layout:
    """Write ``docs`` to one subfolder of ``folder`` for each value of its column ``shard``, 0 or more, which the files then lack."""
    docs.write.partitionBy(shard).parquet(folder)
    path = docs.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(docs.sparkSession.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return {int(f.getPath().getName().split("=")[1]): f.getPath().toString() for f in found if "=" in f.getPath().getName()}


def read_layout(spark: SparkSession, layout: Layout, schema: T.StructType, shard: str) -> DataFrame:
    """The documents of all shards, with the number of theirs in column ``shard``."""
    if not layout:
        return spark.createDataFrame([], schema).withColumn(shard, F.lit(0))
    number = F.regexp_extract(F.input_file_name(), "=([0-9]+)/[^/]*$", 1).cast("int")
    return spark.read.schema(schema).parquet(*layout.values()).withColumn(shard, number)


def reshard(spark: SparkSession, layout: Layout, schema: T.StructType, shards: int, folder: str) -> Layout:
    """Bring the documents of ``layout`` into ``shards`` shards of nearly equal bytes; returns the new layout.

    Documents move in blocks, about 200 to a shard: a document larger than that
    is a block of its own, the others are dealt to blocks by their id. Only the
    blocks' sizes reach the driver, so their number is bounded by the number of
    shards. Shards that gain and lose nothing keep their files; the others are
    written anew to ``folder``, straight from the old files without a shuffle.
    No old file is changed. Shards without documents have no folder.

    The documents need the columns doc_id and text; further ones, whatever their
    names, are carried along. Null text has no bytes; rows with a null id or the
    same id are dealt alike.
    """
    old, new, at = (unused_name(name, schema.names) for name in ("old_shard", "new_shard", "block"))
    size, draw = document_bytes(F.col("text")), F.xxhash64("doc_id")
    measured = staged(read_layout(spark, layout, schema, old).select(old, size.alias("size"), draw.alias("draw")), "document-sizes")
    total = measured.agg(F.sum("size")).first()[0]
    if not total:
        return {}
    grain = max(1, total // (shards * _GRAIN))
    small = measured.where(F.col("size") <= grain).groupBy(old).agg(F.sum("size").alias("bytes")).collect()
    parts = F.create_map(*[F.lit(x).cast("long") for r in small for x in (r[old], -(-r["bytes"] // grain))]) if small else F.lit(None).cast("map<bigint,bigint>")

    def block(size: Column, draw: Column) -> Column:
        return F.when(size > grain, F.least(draw, F.bitwise_not(draw))).otherwise(F.pmod(draw, parts[F.col(old).cast("long")]))

    found = measured.groupBy(old, block(F.col("size"), F.col("draw")).alias(at)).agg(F.sum("size").alias("bytes")).toArrow().sort_by([(old, "ascending"), (at, "ascending")])
    owner = found[old].to_numpy().astype(np.int64)
    place = place_blocks(owner, found["bytes"].to_numpy(), shards)
    changed = set(owner[owner != place].tolist()) | set(place[owner != place].tolist())
    kept = {shard: path for shard, path in layout.items() if shard not in changed}
    if changed:
        plan = F.broadcast(spark.createDataFrame(found.select([old, at]).append_column(new, [place.astype(np.int32)])))
        affected = read_layout(spark, {shard: path for shard, path in layout.items() if shard in changed}, schema, old)
        moved = affected.withColumn(at, block(size, draw)).join(plan, [old, at]).select(*schema.names, new)
        kept |= write_layout(moved, new, folder)
    return kept


def numbered(rows: DataFrame, shard: str, order: list[str], part_rows: int = 1_000_000) -> DataFrame:
    """Add slot, which counts the rows of each ``shard`` from 0 without a gap.

    Rows are numbered within parts of about ``part_rows`` rows; each part goes on
    where those before it end. ``rows`` must not have the columns slot, part,
    place and start.
    """
    rows = staged(rows, "shard-rows")
    most = rows.groupBy(shard).count().agg(F.max("count")).first()[0] or 1
    rows = rows.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(-(-most // part_rows))))
    before = Window.partitionBy(shard).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(shard, "part").count().select(shard, "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    placed = rows.withColumn("place", F.row_number().over(Window.partitionBy(shard, "part").orderBy(*order)) - 1)
    return placed.join(starts, [shard, "part"]).withColumn("slot", F.col("start") + F.col("place")).drop("part", "place", "start")
