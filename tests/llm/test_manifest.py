"""The Merkle manifest against a tree built in one piece, with odd rows."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tickerframe.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, tree int, place long"
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def proofs_of(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root of a tree, and each leaf's neighbours from below to above."""
    proofs, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, place in enumerate(at):
            run = place // 8 * 8
            proofs[i] += [d for k, d in enumerate(leaves[run : run + 8], run) if k != place]
            at[i] = place // 8
        leaves = [digest(*leaves[i : i + 8]) for i in range(0, len(leaves), 8)]
    return leaves[0], proofs


def by_definition(rows: list[tuple]) -> list[tuple]:
    trees = {}
    for row in sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0] is not None, r[0] or 0, leaf_of(r))):
        trees.setdefault(row[2], []).append(row)
    below = {lang: proofs_of([leaf_of(r) for r in own]) for lang, own in trees.items()}
    root, above = proofs_of([subroot for subroot, _ in below.values()])
    return sorted(
        (str(row[0]), leaf_of(row), below[lang][0], root, digest(*below[lang][1][i], *above[k]))
        for k, (lang, own) in enumerate(trees.items()) for i, row in enumerate(own)
    )


def built(docs):
    proof = F.sha2(F.array_join(F.flatten("proof.siblings"), ""), 256)
    return docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("None")), "leaf", "subroot", "root", proof)


def made(n: int, languages: list[str | None]) -> list[tuple]:
    draw = random.Random(n)
    texts = [None, "", "one", "Ä 漢字 😀\n", "word " * 50]
    return [(draw.randrange(2**60), draw.choice("ab"), draw.choice(languages), i, draw.choice(texts), "own", 7, 8) for i in range(n)]


@pytest.mark.parametrize("levels, n", [(1, 700), (1, 9), (2, 1000), (4, 700), (1, 1)])
def test_manifest_equals_one_tree(spark, levels, n):
    rows = made(n, ["en"] * 30 + ["de"] * 3 + [None, "é", "fr", "x1", "x2", "x3", "x4", "x5", "x6"])
    rows += rows[:5] * 3 + [(None, None, None, None, None, None, None, None)] * 20
    found = manifest.build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), levels=levels)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof"]
    assert sorted(map(tuple, built(found).collect())) == by_definition(rows)


def test_ragged_trees(spark):
    for n in (8, 65, 72, 513, 530, 585):
        rows = made(n, ["en"])
        assert sorted(map(tuple, built(manifest.build_manifest(spark.createDataFrame(rows, SCHEMA), levels=1)).collect())) == by_definition(rows)


def test_proofs_tell_changed_rows(spark):
    docs = spark.createDataFrame(made(300, ["en", "de", None]), SCHEMA).withColumn("n_chars", F.col("n_chars") % 7)
    text = F.when(F.col("source") == "a", F.concat("text", F.lit("."))).otherwise(F.col("text"))
    later = manifest.row_digest(*map(F.col, COLUMNS[:-1]), text)
    found = manifest.build_manifest(docs.withColumn("later", later), keep=("later", "source", "text"))
    rows = found.withColumn("folded", manifest.folded_root(F.col("later"), F.col("proof"))).collect()
    assert len(rows) == 300
    assert all((r.folded == r.root) == (r.source == "b" or r.text is None) for r in rows)


def test_no_rows(spark):
    assert manifest.build_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
