"""Text quality by compression with dictionaries of good and of bad text.

Text compresses better with a dictionary made of its like. Each text is
compressed with a zstandard dictionary built from good labelled documents and
with one built from bad ones; the difference of the sizes for each byte of text
is turned into a probability by a logistic curve fitted to labelled documents
that the dictionaries have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerframe.llm.corpus import read_table

# Labelled documents of each class that are fitted to, at most.
SAMPLE_ROWS = 2000

# A dictionary is made of passages from all over the texts, so that what many texts begin with doesn't fill it.
DICTIONARY_BYTES = 128 * 1024
PASSAGE = 128
LEVEL = 6

# Texts are compressed in pieces of this size, so that the dictionaries rather
# than a long text's own earlier parts decide; the sizes add up.
PIECE_BYTES = 512


@dataclass(frozen=True)
class CompressionClassifier:
    """Dictionaries of both classes and the logistic curve from size difference to probability."""

    good: bytes
    bad: bytes
    slope: float
    intercept: float

    def differences(self, texts: list[str]) -> np.ndarray:
        """Bytes that the bad dictionary takes more than the good one, for each byte of text; 0 for empty texts."""
        good, bad = (
            zstandard.ZstdCompressor(dict_data=_dictionary(d), write_content_size=False, write_dict_id=False)
            for d in (self.good, self.bad)
        )
        found = np.zeros(len(texts))
        for k, text in enumerate(texts):
            data = text.encode("utf-8", "surrogatepass")
            pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
            with_bad, with_good = (sum(len(c.compress(p)) for p in pieces) for c in (bad, good))
            found[k] = (with_bad - with_good) / max(len(data), 1)
        return found

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability of being good for each text."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.differences(texts) + self.intercept, -500, 500)))


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=LEVEL)
    return dictionary


def _logistic(x: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of greatest likelihood, slightly drawn to 0, by Newton's method."""
    scale = float(np.abs(x).max(initial=0)) or 1.0
    design, weights = np.stack([x / scale, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        weights += np.linalg.solve(hessian, design.T @ (good - p) - 1e-3 * weights)
    return float(weights[0] / scale), float(weights[1])


def _passages(text: Column, key: Column, length: int) -> Column:
    """About ``length`` characters of a text, from places spread over all of it; a shorter text whole."""
    n = max(length // PASSAGE, 1)
    size, room = min(length, PASSAGE), F.length(text) - min(length, PASSAGE)
    within = F.pmod(F.xxhash64(key, F.lit("passage")), F.lit(1000)) / 1000
    cut = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.substring(text, (room * (i + within) / n).cast("int") + 1, F.lit(size)))
    return F.when(F.length(text) <= length, text).otherwise(F.array_join(cut, "\n"))


def _size_differences(docs: DataFrame, model: CompressionClassifier) -> DataFrame:
    """``(id, difference)`` for the whole text of each row of ``docs(id, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.differences([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found)], ["id", "difference"])

    return docs.select("id", "text").mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, difference double")


def fit_classifier(
    docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, id_col: str = "doc_id", text_col: str = "text"
) -> CompressionClassifier:
    """A classifier from the labelled documents; ``labels`` are ``(id_col, quality)``, 1 for good ones and 0 for bad.

    Up to ``rows`` documents of each class are picked by a hash of their id.
    Every other one gives passages to its class's dictionary, and the curve is
    fitted to the whole texts of the rest. The odds of a good document are
    those of all labels. Without two documents of each class the score is the
    share of good ones, a half if there are none at all.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    known = labels.where("quality in (0, 1)").select(F.col(id_col).alias("id"), "quality")
    counts = {r.quality: r["count"] for r in known.groupBy("quality").count().collect()}
    good, bad = counts.get(1, 0), counts.get(0, 0)
    if min(good, bad) < 2:
        return CompressionClassifier(b" ", b" ", 0.0, float(np.log((good + 0.5) / (bad + 0.5))))
    picked = []
    for quality in (1, 0):
        first = known.where(F.col("quality") == quality).orderBy(F.xxhash64("id"), "id").limit(rows).collect()
        picked += [(r.id, quality, place % 2) for place, r in enumerate(first)]
    sample = docs.sparkSession.createDataFrame(picked, f"id {texts.schema['id'].dataType.simpleString()}, quality int, half int")
    # At most 2 * rows ids are sent to the texts.
    sampled = texts.join(F.broadcast(sample), "id")

    dictionaries = []
    for quality in (1, 0):
        own = sampled.where((F.col("quality") == quality) & (F.col("half") == 0))
        share = max(DICTIONARY_BYTES // max(sum(q == quality and not half for _, q, half in picked), 1), PASSAGE // 2)
        found = own.select("id", _passages(F.col("text"), F.col("id"), share).alias("passages")).orderBy("id", "passages").collect()
        content = b"\n".join(r.passages.encode("utf-8", "surrogatepass") for r in found)
        dictionaries.append(content[-DICTIONARY_BYTES:] or b" ")

    model = CompressionClassifier(*dictionaries, 0.0, 0.0)
    rest = sampled.where("half = 1")
    found = _size_differences(rest, model).join(F.broadcast(sample), "id").select("difference", "quality").collect()
    truth = np.array([float(r.quality) for r in found])
    if len(set(truth)) < 2:
        return CompressionClassifier(b" ", b" ", 0.0, float(np.log(good / bad)))
    slope, intercept = _logistic(np.array([r.difference for r in found]), truth)
    intercept += float(np.log(good / bad * (truth == 0).sum() / (truth == 1).sum()))
    return CompressionClassifier(*dictionaries, slope, intercept)


def score_documents(
    docs: DataFrame, model: CompressionClassifier, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id_col, score, predicted)`` for the whole text of every row.

    NULL counts as empty, and an empty text scores where the curve has no
    difference. Repeated rows are kept, further columns are ignored, and an
    empty table gives an empty result.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = sent.value.scores([t or "" for t in batch.column(1).to_pylist()])
            columns = [batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "score", "predicted"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, score double, predicted int").withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every stored document, fitted to labels outside the held-out third."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_classifier(docs, labels.where(~held_out))
    return score_documents(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
