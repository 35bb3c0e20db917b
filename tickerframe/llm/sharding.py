"""Even shards of a corpus by sampled splitters.

Rows are ordered by a hash of their text and then by id, which scatters
sources and lengths and keeps copies together. A sample of keys, drawn in
proportion to size, gives splitters that cut the order into ranges of about
equal bytes; ranges that come out too full are cut again. The exact bytes of
the ranges then tell where each shard must begin.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerframe.llm.corpus import read_table, stored

SHARDS = 8

# Rows that a range should hold, the most ranges there may be (the driver
# holds their borders), and the keys sampled for each.
RANGE_ROWS = 50_000
MAX_RANGES = 4096
KEYS_PER_RANGE = 30

# A range is cut again beyond this many times the bytes or the rows it should have.
OVERFULL = 2

# Copies stay in one shard if that moves its border by at most this share of the shard.
SLACK = 0.005

# A row's place in the order: hash of its text, then id; a row without an id comes first.
Key = tuple[int, int]
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def _place() -> Column:
    return F.coalesce("id", F.lit(LOWEST)).alias("id")


def _sized(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(
        F.col(id_col).cast("long").alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key"),
    )


def _splitters(rows: DataFrame, total: int, ranges: int) -> list[Key]:
    """Keys that cut ``rows`` of ``total`` bytes into about ``ranges`` equal parts, from a sample weighted by size.

    A row is drawn with the chance of its size over ``step`` and then stands
    for ``step`` bytes; larger rows are always drawn and stand for themselves.
    """
    step = max(total // (ranges * KEYS_PER_RANGE), 1)
    draw = F.pmod(F.xxhash64("id", "key", F.lit("draw")), F.lit(step)) < F.col("size")
    sample = sorted((r.key, r.id, max(r.size, step)) for r in rows.where(draw).select("key", _place(), "size").collect())
    weight, passed, chosen = sum(s for _, _, s in sample), 0, []
    for key, row, size in sample:
        if passed * ranges >= (len(chosen) + 1) * weight:
            chosen.append((key, row))
        passed += size
    return chosen


def _in_ranges(rows: DataFrame, splitters: list[Key]) -> DataFrame:
    """``rows`` with the number of splitters at or before each row as ``range``."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch.column("key").to_pylist(), batch.column("id").fill_null(LOWEST).to_pylist())
            found = pa.array([bisect_right(splitters, k) for k in keys], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "range"])

    return rows.mapInArrow(place, "id long, size long, text_crc32 long, key long, range int")


def _cut_ranges(rows: DataFrame, total: int, count: int) -> tuple[DataFrame, list]:
    """Rows with their ranges, and each range's bytes; overfull ranges are divided until none can be."""
    ranges = min(max(-(-count // RANGE_ROWS), 1), MAX_RANGES)
    splitters = _splitters(rows, total, ranges) if ranges > 1 else []
    while True:
        ranged = stored(_in_ranges(rows, splitters))
        filled = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).orderBy("range").collect()
        more = set()
        for r in filled:
            if r.n == 1 or len(splitters) >= 2 * MAX_RANGES:
                continue
            inside = ranged.where(F.col("range") == r.range)
            if r.bytes * ranges > OVERFULL * total:
                more.update(_splitters(inside, r.bytes, -(-r.bytes * ranges // total)))
            # Many empty texts have few bytes, but are sorted like others.
            if r.n * ranges > OVERFULL * count:
                more.update(_splitters(inside.withColumn("size", F.lit(1).cast("long")), r.n, -(-r.n * ranges // count)))
        if more <= set(splitters):
            return ranged, filled
        splitters = sorted(more | set(splitters))


def _after(cut: Key) -> Column:
    """Whether a row's key is ``cut`` or comes after it."""
    return (F.col("key") > cut[0]) | ((F.col("key") == cut[0]) & (_place() >= cut[1]))


def _borders(ranged: DataFrame, filled: list, total: int, shards: int) -> list[Key]:
    """The first key of each shard but the first, so that all have the same bytes."""
    wanted, passed = [], 0
    for r in filled:
        wanted += [(r.range, total * k // shards - passed) for k in range(1, shards) if passed <= total * k // shards < passed + r.bytes]
        passed += r.bytes
    if not wanted:
        return []
    spark = ranged.sparkSession
    marks = F.broadcast(spark.createDataFrame(wanted, "range int, mark long"))
    before = F.sum("size").over(Window.partitionBy("range").orderBy("key", "id")) - F.col("size")
    inner = ranged.where(F.col("range").isin([r for r, _ in wanted])).withColumn("before", before)
    crossing = inner.join(marks, "range").where(F.col("before") + F.col("size") > F.col("mark"))
    cuts = [tuple(r.cut) for r in crossing.groupBy("range", "mark").agg(F.min(F.struct("key", _place())).alias("cut")).collect()]
    return sorted(_beside_copies(ranged, cuts, SLACK * total / shards))


def _beside_copies(ranged: DataFrame, cuts: list[Key], slack: float) -> list[Key]:
    """Each border moved to the nearer end of the copies it divides, if less than ``slack`` bytes lie between."""
    moved = []
    copies = ranged.where(F.col("key").isin([k for k, _ in cuts]))
    sides = [F.sum(F.when((F.col("key") == k) & (_place() < i), F.col("size"))) for k, i in cuts]
    sides += [F.sum(F.when((F.col("key") == k) & (_place() >= i), F.col("size"))) for k, i in cuts]
    sizes = [s or 0 for s in copies.agg(*sides).first()]
    for cut, left, right in zip(cuts, sizes, sizes[len(cuts) :]):
        ends = (left, (cut[0], LOWEST)), (right, (cut[0], HIGHEST))
        size, end = min(ends)
        moved.append(end if size <= slack else cut)
    return moved


def shard_documents(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's shard and place in it: ``(id_col, size, text_crc32, shard, slot)``.

    ``size`` is the text's UTF-8 bytes plus 1, and the shards' sums differ by
    little more than a document or a small group of copies. Slots count from 0
    in each shard without gaps. A NULL text counts as empty. Rows that repeat
    an id and text, or have no id, get slots of their own, further columns are
    ignored, and an empty table gives an empty result.
    """
    rows = stored(_sized(docs, id_col, text_col))
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    ranged, filled = _cut_ranges(rows, total, count)
    cuts = _borders(ranged, filled, total, shards)
    shard = sum((_after(c).cast("int") for c in cuts), F.lit(0))
    placed = ranged.withColumn("shard", shard)
    offsets, seen = [], dict.fromkeys(range(shards), 0)
    for r in placed.groupBy("range", "shard").count().orderBy("range", "shard").collect():
        offsets.append((r.range, r.shard, seen[r.shard]))
        seen[r.shard] += r["count"]
    known = F.broadcast(docs.sparkSession.createDataFrame(offsets, "range int, shard int, offset long"))
    rank = F.row_number().over(Window.partitionBy("range", "shard").orderBy("key", "id"))
    return placed.withColumn("rank", rank).join(known, ["range", "shard"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("offset") + F.col("rank") - 1).alias("slot")
    )


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight shards of the stored documents with nearly equal bytes."""
    placed = shard_documents(read_table(spark, base_dir, "documents"))
    grown = F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", grown)
