"""Mix a corpus to target weights by balanced sampling with the cube method.

Each source gets a target number of words. Its documents are taken whole as
often as the target holds the source, and the rest is drawn: every document
starts with the same inclusion probability, and the flight moves these
probabilities in directions that change neither the expected words nor the
expected documents, until they are 0 or 1. At most two per group of documents
stay between; the groups' leftovers fly again together, and the last two of a
source land where its words come closest to the target. What is then missing
is made up for by exchanging documents.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerframe.llm.corpus import WORD_PATTERN, read_table, stored, stored_table

# No document is taken more often than this.
MAX_COPIES = 3

# Weights of the sources in order of their names, repeated.
WEIGHTS = (1, 2, 3)

# Documents of a source that fly together.
GROUP_ROWS = 20_000

SEED = 17
NEARLY = 1e-9

ROW_SCHEMA = "place int, id {id}, size long, copies int, chance double, groups long"


def fly(sizes: np.ndarray, chances: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Inclusion probabilities moved to 0 or 1, all but at most two.

    Keeps ``sum(chances)`` and ``sum(sizes * chances)`` up to rounding. Works
    on three documents at a time: their probabilities can move along the one
    direction orthogonal to both totals until one of them is settled.
    """
    chances = chances.astype(float).copy()
    size, draws = sizes.astype(float).tolist(), iter(rng.random(len(sizes) + 1).tolist())
    moving: list[int] = []
    for k in np.nonzero((chances > NEARLY) & (chances < 1 - NEARLY))[0].tolist():
        moving.append(k)
        if len(moving) < 3:
            continue
        a, b, c = (size[i] for i in moving)
        way = (c - b, a - c, b - a) if not a == b == c else (1.0, -1.0, 0.0)
        now = [float(chances[i]) for i in moving]
        ahead = min((1 - p) / w if w > 0 else p / -w for p, w in zip(now, way) if w)
        back = min(p / w if w > 0 else (1 - p) / -w for p, w in zip(now, way) if w)
        step = ahead if next(draws) * (ahead + back) < back else -back
        for i, p, w in zip(moving, now, way):
            chances[i] = p + step * w
        moving = [i for i in moving if NEARLY < chances[i] < 1 - NEARLY]
    return np.where(chances <= NEARLY, 0.0, np.where(chances >= 1 - NEARLY, 1.0, chances))


def land(sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """The last undecided documents in or out, so that the words come closest to what was expected.

    A long document may still leave the words half its length off. Then drawn
    documents change places with ones left out, each time the pair whose
    difference in length makes up for it best.
    """
    left = np.nonzero((chances > 0) & (chances < 1))[0]
    if not len(left):
        return chances
    options = [np.array(o, dtype=float) for o in product((0, 1), repeat=len(left))]
    landed = chances.copy()
    landed[left] = min(options, key=lambda o: abs(float(sizes[left] @ (o - chances[left]))))
    excess = float(sizes @ (landed - chances))
    while True:
        drawn, out = (np.nonzero(landed == v)[0] for v in (1, 0))
        if not len(drawn) or not len(out):
            return landed
        drawn = drawn[np.argsort(sizes[drawn], kind="stable")]
        after = np.searchsorted(sizes[drawn], sizes[out] + excess)
        near = np.stack([np.maximum(after - 1, 0), np.minimum(after, len(drawn) - 1)])
        rest = excess - sizes[drawn[near]] + sizes[out]
        side, k = np.unravel_index(np.argmin(np.abs(rest)), rest.shape)
        if abs(rest[side, k]) > abs(excess) - NEARLY:
            return landed
        landed[drawn[near[side, k]]], landed[out[k]] = 0.0, 1.0
        excess = float(rest[side, k])


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """``(source, place, source_size, n_rows, target)``, a row for each source of ``sizes(source, size)``.

    The targets share the words of the whole corpus by weight. A target above
    ``max_copies`` times its source's words is cut to that, and the others
    share the rest by weight. NULL is a source of its own, the last.
    The windows run over the list of sources, not over documents.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") % len(weights) + 1).cast("int"))
    listed = sources.withColumn("place", place).withColumn("weight", weight)
    listed = listed.withColumn("limit", max_copies * F.col("source_size") / F.col("weight"))
    by_limit = Window.orderBy("limit", "place")
    everything = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    onwards = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - max_copies * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    per_weight = listed.withColumn("share", left / F.sum("weight").over(onwards))
    level = F.min(F.when(F.col("share") <= F.col("limit"), F.struct("limit", "place", "share"))).over(everything)["share"]
    target = F.least(level * F.col("weight"), (max_copies * F.col("source_size")).cast("double"))
    return per_weight.select("source", "place", "source_size", "n_rows", target.alias("target"))


def _part() -> Column:
    """The group of a row within its source."""
    return F.pmod(F.xxhash64("id"), F.col("groups"))


def _flight(rows: DataFrame, id_type: str, last: bool) -> DataFrame:
    """One flight in each group; ``groups`` is the number of groups of the row's source."""

    def run(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.drop_columns("part").sort_by([("size", "descending"), ("id", "ascending")])
        sizes = group["size"].to_numpy()
        chances = fly(sizes, group["chance"].to_numpy(), np.random.default_rng([SEED, *(k.as_py() for k in key)]))
        decided = pa.array(land(sizes, chances) if last else chances)
        return group.set_column(group.schema.get_field_index("chance"), "chance", decided)

    parted = rows.withColumn("part", _part())
    return parted.groupBy("place", "part").applyInArrow(run, ROW_SCHEMA.format(id=id_type))


def mix_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    weights: tuple[float, ...] = WEIGHTS,
    max_copies: int = MAX_COPIES,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """How often the mix takes each document: ``(id_col, size, source_size, target, taken, copies)``.

    ``size`` counts words and ``taken`` is ``copies`` times it. A NULL or empty
    text has size 0. Repeated rows are drawn as documents of their own, further
    columns are ignored, and an empty table gives an empty result. The draw
    depends on the rows alone, so reruns agree.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    sizes = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size")))
    id_type = sizes.schema["id"].dataType.simpleString()
    sources = stored_table(source_targets(sizes, weights, max_copies))
    often = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_copies))))
    often = F.coalesce(often, F.lit(0.0))
    rows = sizes.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).select(
        "place", "id", "size", F.floor(often).cast("int").alias("copies"), (often - F.floor(often)).alias("chance"),
        F.ceil(F.col("n_rows") / group_rows).alias("groups"),
    )
    groups = -(-(sources.agg(F.max("n_rows")).first()[0] or 0) // group_rows)
    # Sources of one group land with all their rows, larger ones with their leftovers and the documents of one group.
    landing, settled = rows.where("groups = 1"), []
    while groups > 1:
        flown = stored(_flight(rows.where("groups > 1"), id_type, last=False))
        done = flown.where("chance in (0, 1)")
        if not settled:
            landing = landing.unionByName(done.where(_part() == 0).withColumn("groups", F.lit(1).cast("long")))
            done = done.where(_part() != 0)
        settled.append(done)
        rows = flown.where("chance not in (0, 1)").withColumn("groups", F.ceil(2 * F.col("groups") / group_rows))
        landing = landing.unionByName(rows.where("groups = 1"))
        groups = -(-2 * groups // group_rows)
    decided = _flight(landing, id_type, last=True)
    for part in settled:
        decided = decided.unionByName(part)
    copies = (F.col("copies") + F.col("chance")).cast("int")
    return decided.withColumn("copies", copies).join(sources, "place").select(
        F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with all their columns.

    Rows that share an id, or have none, are taken equally often.
    """
    mix = mix_documents(docs, id_col, source_col, text_col).groupBy(F.col(id_col).alias("id")).agg(F.max("copies").alias("copies"))
    same = F.col(f"docs.`{id_col}`").eqNullSafe(F.col("taken.id"))
    rows = docs.alias("docs").join(mix.where("copies > 0").alias("taken"), same)
    return rows.select(F.inline(F.array_repeat(F.struct(*(F.col(f"docs.`{c}`") for c in docs.columns)), F.col("taken.copies"))))


def corpus_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The words that the weighted mix takes from every stored document."""
    return mix_documents(read_table(spark, base_dir, "documents"))
