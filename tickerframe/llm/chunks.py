"""Document fingerprints from content-defined chunks.

A gear hash rolls over the text's bytes and sets a border wherever its top
bits are zero, so the borders depend on the nearby bytes alone and an edit
moves only those beside it. Borders are rarer before a chunk's normal length
than after it, which keeps lengths close together. The fingerprint is the set
of the chunks' digests with their lengths; the share of a text's length whose
chunks another text has as well tells how far the one is contained in the other.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerframe.llm.corpus import read_table

# Bytes of a chunk at least, normally and at most.
SHORTEST, NORMAL, LONGEST = 16, 64, 256

# Top bits of the hash that must be zero before and after the normal length.
STRICT_BITS, LOOSE_BITS = 7, 5

# A number for each byte value; sums of shifted numbers are the rolling hash.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], dtype=np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash at every byte: each step doubles the hash and adds the byte's number, so 32 bytes count."""
    hashes = GEAR[data]
    for reach in (1, 2, 4, 8, 16):
        longer = hashes.copy()
        longer[reach:] += hashes[:-reach] << np.uint32(reach)
        hashes = longer
    return hashes


def chunk_ends(data: bytes) -> list[int]:
    """End of each chunk."""
    hashes = gear_hashes(np.frombuffer(data, np.uint8))
    loose = (np.nonzero(hashes >> np.uint32(32 - LOOSE_BITS) == 0)[0] + 1).tolist()
    strict = (np.nonzero(hashes >> np.uint32(32 - STRICT_BITS) == 0)[0] + 1).tolist()
    ends, start, size = [], 0, len(data)
    while size - start > SHORTEST:
        end = min(start + LONGEST, size)
        for borders, first, last in ((strict, start + SHORTEST, start + NORMAL), (loose, start + NORMAL, end)):
            k = bisect_left(borders, first)
            if k < len(borders) and borders[k] < last:
                end = borders[k]
                break
        ends.append(end)
        start = end
    return ends if start == size else [*ends, size]


def chunk_lengths(text: str) -> dict[str, int]:
    """Length in bytes by digest of the text's distinct chunks."""
    data, start, found = text.encode("utf-8", "surrogatepass"), 0, {}
    for end in chunk_ends(data):
        found[xxhash.xxh32_hexdigest(data[start:end])] = end - start
        start = end
    return found


def fingerprint_text(chunks: dict[str, int]) -> str:
    """The fingerprint as ``digest:length``, comma-joined in order of the digests."""
    return ",".join(f"{digest}:{chunks[digest]}" for digest in sorted(chunks))


def containment(chunks: dict[str, int], other: dict[str, int]) -> float:
    """Share of the chunks' length that ``other`` has too; an empty text is contained in empty ones only."""
    if not chunks:
        return float(not other)
    return sum(chunks[d] for d in chunks.keys() & other.keys()) / sum(chunks.values())


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, fingerprint)`` of every row; empty for a NULL or empty text."""

    @F.pandas_udf("string")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_text(chunk_lengths(t or "")) for t in texts], dtype=object)

    return docs.select(id_col, fingerprint(F.col(text_col).cast("string")).alias("fingerprint"))


def _beside_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(part, copied, id, text)`` so that each row's successor follows in the same part.

    Parts are ranges of ids, each sorted. The first row of a part is copied to
    the end of the part before it, and that of the first part to the last.
    Rows without an id come first.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = 4 * partitions
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    quantiles = rows.select("id").approxQuantile("id", [k / parts for k in range(1, parts)], 0.1 / parts)
    borders = np.unique(np.array(quantiles, dtype=np.int64))
    place = F.coalesce("id", F.lit(-(1 << 63)))

    @F.pandas_udf("int")
    def part_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(borders, ids.to_numpy(), side="right"))

    firsts = sorted(tuple(r) for r in rows.select(place.alias("id")).groupBy(part_of("id").alias("part")).agg(F.min("id")).collect())
    before = {first: firsts[k - 1][0] for k, (_, first) in enumerate(firsts)}

    @F.pandas_udf("array<int>")
    def parts_of(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(borders, ids.to_numpy(), side="right").tolist()
        return pd.Series([[part, before[i]] if i in before else [part] for part, i in zip(own, ids.tolist())])

    placed = rows.select("id", "text", F.posexplode(parts_of(place)).alias("copied", "part"))
    return placed.repartition(partitions, "part").sortWithinPartitions("part", "copied", "id")


def compare_edited(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint of every text, and how much of it an edited text and the next document contain.

    The edited text has the last quarter of the code points replaced by the
    first as many of the next document by id; the last document's next is the
    first. Returns ``(id_col, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next)``. A NULL text counts as empty,
    rows that repeat an id follow one another, further columns are ignored, and
    an empty table gives an empty result.
    """

    def compared(text: str, chunks: dict[str, int], after: str, after_chunks: dict[str, int]) -> tuple:
        replaced = len(text) // 4
        edited = text[: len(text) - replaced] + after[:replaced]
        edited_chunks = chunk_lengths(edited)
        digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
        near = containment(chunks, edited_chunks), containment(chunks, after_chunks)
        return len(text), digest, fingerprint_text(chunks), fingerprint_text(edited_chunks), *near

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            found = []
            for row, text, copied in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "copied"))):
                if copied and waiting is None:
                    continue
                chunks = chunk_lengths(text)
                if waiting is not None:
                    found.append((waiting[0], *compared(*waiting[1:], text, chunks)))
                waiting = None if copied else (row, text, chunks)
            columns = zip(*found) if found else [()] * len(RESULT)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, RESULT.values())], list(RESULT))

    schema = "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return _beside_next(docs, id_col, text_col).mapInArrow(run, schema).withColumnRenamed("id", id_col)


RESULT = {
    "id": pa.int64(),
    "n_chars": pa.int64(),
    "edited_sha256": pa.string(),
    "fingerprint": pa.string(),
    "edited_fingerprint": pa.string(),
    "near_edited": pa.float64(),
    "near_next": pa.float64(),
}


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chunk fingerprints of the stored documents, compared with edited texts and neighbours."""
    return compare_edited(read_table(spark, base_dir, "documents"))
