"""A Merkle manifest of a dataset: one digest for all rows, and for each row the proof that it belongs.

Rows are leaves of one tree for each group, in the order of their ids; the
groups' roots are the leaves of the tree above. Every ``FANOUT`` neighbours
become one node until a single one is left. A row's proof holds its
neighbours on every level, so a row can be checked with the root alone.

Blocks of neighbouring leaves are hashed where they lie. The levels above are
made by a butterfly exchange: in each round, blocks with the same place in
``FANOUT`` neighbouring subtrees swap these subtrees' roots, and each hashes
them into their parent for itself. After the last round every block holds the
root and all its upper neighbours, so nothing needs to be handed back down.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerframe.llm.corpus import stored

FANOUT = 8

# Levels of the tree within a block of leaves.
LEVELS = 4

PROOF = "array<struct<place:int,siblings:array<string>>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 over the columns' values in hexadecimal.

    Each value is written as its length in bytes, a colon and its text, and
    NULL as a hyphen, so that no two different rows are written alike.
    """
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def _digest(parts: list[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; another leaf than the proof was made for gives another root."""

    def parent(digest: Column, level: Column) -> Column:
        return F.sha2(F.array_join(F.array_insert(level["siblings"], level["place"] + 1, digest), ""), 256)

    return F.aggregate(proof, leaf, parent)


def _numbered(leaves: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Leaves with the number of their tree and their place in it, and the size of each tree.

    Leaves are sorted over all partitions. The driver gets one count for
    each partition and tree in it, from which each partition knows where its
    trees begin.
    """
    # The position tells equal rows apart, so that many of them spread over partitions.
    placed = leaves.withColumn("row", F.monotonically_increasing_id())
    order = ["tree_key", "id", "leaf", "row"]
    in_order = stored(placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("row"))
    partition = F.spark_partition_id().alias("partition")
    runs = in_order.groupBy(partition, "tree_key").count().collect()
    runs.sort(key=lambda r: (r["tree_key"] is not None, (r["tree_key"] or "").encode(), r["partition"]))
    begins: dict[tuple[int, str | None], tuple[int, int]] = {}
    sizes: dict[int, int] = {}
    trees: dict[str | None, int] = {}
    for r in runs:
        tree = trees.setdefault(r["tree_key"], len(trees))
        begins[r["partition"], r["tree_key"]] = tree, sizes.get(tree, 0)
        sizes[tree] = sizes.get(tree, 0) + r["count"]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str | None, int] = {}
        for batch in batches:
            tree, place = [], []
            for partition, key in zip(batch.column("partition").to_pylist(), batch.column("tree_key").to_pylist()):
                own, begin = begins[partition, key]
                tree.append(own)
                place.append(begin + seen.get(key, 0))
                seen[key] = seen.get(key, 0) + 1
            kept = batch.drop_columns(["partition", "tree_key"])
            columns = [pa.array(tree, pa.int32()), pa.array(place, pa.int64()), *kept.columns]
            yield pa.RecordBatch.from_arrays(columns, ["tree", "place", *kept.schema.names])

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in in_order.drop("tree_key").schema.fields]
    return in_order.select(partition, "*").mapInArrow(number, ", ".join(["tree int, place long", *kept])), sizes


def _subtree(digests: list[str], height: int | None) -> list[list[str]]:
    """Nodes of a block level by level, from its leaves to its root.

    Blocks of a larger tree all have the same ``height``; one that is a whole
    tree (None) ends at its root.
    """
    levels = [digests]
    while len(levels[-1]) > 1 if height is None else len(levels) <= height:
        last = levels[-1]
        levels.append([_digest(last[i : i + FANOUT]) for i in range(0, len(last), FANOUT)])
    return levels


def exchange(nodes: DataFrame, most: int) -> DataFrame:
    """``nodes(tree, place, n, digest, proof)`` after all rounds: each with its tree's root, and its proof up to there.

    ``n`` is the number of nodes in a tree, their places count from 0, and
    ``most`` is the largest ``n``.
    """
    span = 1
    while span < most:
        # Subtrees of `span` nodes, of which up to FANOUT become one. The last one may have fewer nodes than
        # its neighbours; these then stand in for the missing ones too, so that all have a partner in it.
        subtree, within = F.floor(F.col("place") / span), F.col("place") % span
        held = F.least(F.lit(span), F.col("n") - subtree * span)
        going = F.col("n") > span
        partners = nodes.where(going).select(
            "*", subtree.alias("subtree"), F.explode(F.sequence(within, F.lit(span - 1).cast("long"), held.cast("long"))).alias("within")
        )
        same = Window.partitionBy("tree", F.floor(F.col("subtree") / FANOUT), "within")
        swapped = F.sort_array(F.collect_list(F.struct("subtree", "digest")).over(same))
        own = (F.col("subtree") % FANOUT).cast("int")
        siblings = F.filter("swapped", lambda s: s["subtree"] != F.col("subtree"))["digest"]
        met = partners.withColumn("swapped", swapped).where(F.col("within") == F.col("place") % span)
        risen = met.select(
            "tree", "place", "n", F.sha2(F.array_join("swapped.digest", ""), 256).alias("digest"),
            F.array_append("proof", F.struct(own.alias("place"), siblings.alias("siblings"))).cast(PROOF).alias("proof"),
        )
        nodes = risen.unionByName(nodes.where(~going))
        span *= FANOUT
    return nodes


def build_manifest(
    docs: DataFrame,
    columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
    id_col: str = "doc_id",
    group_col: str = "lang",
    keep: tuple[str, ...] = (),
    levels: int = LEVELS,
) -> DataFrame:
    """``(id_col, *keep, leaf, subroot, root, proof)`` for every row.

    ``leaf`` is the digest of the row's ``columns``, ``subroot`` that of its
    group and ``root`` that of the table, all in lowercase hexadecimal.
    ``proof`` lists the levels from the leaf to the root: the node's place
    among its neighbours and their digests. :func:`folded_root` checks it.

    Groups come in the order of their UTF-8 bytes with NULL first, leaves in
    that of their ids; rows with equal ids in that of their digests. Repeated
    rows are leaves of their own. A group of one row has its leaf as subroot,
    and an empty table gives an empty result. Further columns are ignored
    unless they are in ``keep``.

    Each task hashes blocks of ``FANOUT ** levels`` leaves. Groups should be few (languages, not hosts): the driver numbers them.
    """
    leaves = docs.select(
        docs[group_col].cast("string").alias("tree_key"), docs[id_col].alias("id"), row_digest(*(docs[c] for c in columns)).alias("leaf"),
        F.struct(F.lit(0), *(docs[c] for c in keep)).alias("kept"),
    )
    numbered, sizes = _numbered(leaves)
    block_leaves = FANOUT**levels
    height = {tree: None if size <= block_leaves else levels for tree, size in sizes.items()}
    blocked = numbered.withColumn("block", F.floor(F.col("place") / block_leaves))

    def hash_block(key: tuple, rows: pa.Table) -> pa.Table:
        tree, block = (k.as_py() for k in key)
        digests = rows.sort_by("place").column("leaf").to_pylist()
        root = _subtree(digests, height[tree])[-1][0]
        return pa.table({"tree": pa.array([tree], pa.int32()), "place": pa.array([block], pa.int64()), "digest": [root]})

    roots = blocked.select("tree", "block", "place", "leaf").groupBy("tree", "block").applyInArrow(hash_block, "tree int, place long, digest string")
    blocks = {tree: -(-size // block_leaves) for tree, size in sizes.items()}
    n = F.create_map(*(F.lit(x) for pair in blocks.items() for x in pair))[F.col("tree")] if blocks else F.lit(0)
    nodes = roots.select("tree", "place", n.cast("long").alias("n"), "digest", F.array().cast(PROOF).alias("proof"))
    within = stored(exchange(nodes, max(blocks.values(), default=0)))

    tops = within.where("place = 0").select(
        F.lit(0).alias("tree"), F.col("tree").cast("long").alias("place"), F.lit(len(blocks)).cast("long").alias("n"),
        "digest", F.array().cast(PROOF).alias("proof"),
    )
    above = exchange(tops, len(blocks)).select(F.col("place").cast("int").alias("tree"), F.col("digest").alias("root"), F.col("proof").alias("above"))
    upper = within.join(F.broadcast(above), "tree").select(
        "tree", F.col("place").alias("block"), F.col("digest").alias("subroot"), "root", F.concat("proof", "above").alias("proof")
    )

    def prove(key: tuple, rows: pa.Table, above: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        [top] = above.to_pylist()
        below = _subtree(rows.column("leaf").to_pylist(), height[key[0].as_py()])[:-1]
        proofs = []
        for i in range(len(rows)):
            proof = []
            for level in below:
                begin, place = i - i % FANOUT, i % FANOUT
                run = level[begin : begin + FANOUT]
                proof.append({"place": place, "siblings": run[:place] + run[place + 1 :]})
                i //= FANOUT
            proofs.append(proof + top["proof"])
        found = rows.select(["id", "kept", "leaf"])
        for name in ("subroot", "root"):
            found = found.append_column(name, pa.array([top[name]] * len(rows), pa.string()))
        return found.append_column("proof", pa.array(proofs, proof_type))

    proof_type = pa.list_(pa.struct([("place", pa.int32()), ("siblings", pa.list_(pa.string()))]))
    kept = [f"{c} {blocked.schema[c].dataType.simpleString()}" for c in ("id", "kept")]
    proved = blocked.groupBy("tree", "block").cogroup(upper.groupBy("tree", "block")).applyInArrow(
        prove, ", ".join([*kept, f"leaf string, subroot string, root string, proof {PROOF}"])
    )
    return proved.select(F.col("id").alias(id_col), *(F.col("kept")[c].alias(c) for c in keep), "leaf", "subroot", "root", "proof")
