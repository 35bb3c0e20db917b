"""Rule-based quality filter that tries the most rejecting rule per second first.

A document is dropped at the first rule it breaks, so the order of the rules
sets the cost, never the verdict. Each rule's running time, that of the counts
it needs included, and share of rejections are measured on a sample, and the
rules run by falling rejections per second.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerframe.llm.corpus import byte_words, read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

VERDICT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean"
)
VERDICT_COLUMNS = [field.split()[0] for field in VERDICT_SCHEMA.split(", ")]

# Documents on which the rules' costs and rejections are measured, about.
SAMPLE_ROWS = 2000


class Measures:
    """Counts of one text, each made when a rule or the result first needs it."""

    def __init__(self, text: str) -> None:
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return byte_words(self.text)

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, WHITE_SPACE))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        return repeated_lines(self.text)

    @cached_property
    def n_repeat_words(self) -> int:
        return repeated_words(self.words)


@dataclass(frozen=True)
class Rule:
    """A named test of a text and its measures; true rejects the document."""

    name: str
    rejects: Callable[[str, Measures], bool]


def repeated_words(words: Sequence[bytes]) -> int:
    """Number of words that lie in a three-word window found at least twice in the text."""
    if len(words) < 4:
        return 0
    ids: dict[bytes, int] = {}
    number = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    _, pairs = np.unique(number[:-1] * len(ids) + number[1:], return_inverse=True)
    _, window, count = np.unique(pairs[:-1] * len(ids) + number[2:], return_inverse=True, return_counts=True)
    twice = count[window] > 1
    covered = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        covered[shift : shift + len(twice)] |= twice
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Number of lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def passes_all(m: Measures, rules: Sequence[Rule]) -> bool:
    """Whether a text passes all rules; the first that it breaks ends the trial."""
    return not any(rule.rejects(m.text, m) for rule in rules)


def _mostly_capitals(text: str, _: Measures) -> bool:
    return 2 * sum(map(str.isupper, text)) > sum(map(str.isalpha, text))


# Limits that hold whatever other rules are given.
BASE_RULES = (
    Rule("few words", lambda _, m: m.n_words < 50),
    Rule("repeated words", lambda _, m: 100 * m.n_repeat_words > 50 * m.n_words),
)
DEFAULT_RULES = (
    Rule("symbols", lambda _, m: 10 * m.n_symbols > m.n_words),
    Rule("exclamations", lambda text, m: 5 * text.count("!") > m.n_words),
    Rule("repeated lines", lambda text, m: 2 * m.n_dup_lines > text.count("\n") + 1),
    Rule("word length", lambda _, m: not 2 * m.n_words <= m.word_chars <= 15 * m.n_words),
    Rule("capitals", _mostly_capitals),
)


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def order_rules(texts: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by falling rejections per second, as measured on about ``sample_rows`` rows of ``texts``."""

    def trial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected = np.zeros(len(rules)), np.zeros(len(rules), np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for k, rule in enumerate(rules):
                    m = Measures(text)
                    began = time.perf_counter()
                    rejected[k] += rule.rejects(text, m)
                    seconds[k] += time.perf_counter() - began
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(rules)), pa.int32()), pa.array(seconds), pa.array(rejected)], ["rule", "seconds", "rejected"]
        )

    every = max(1, texts.count() // sample_rows)
    sample = texts.where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).select("text")
    tried = sample.mapInArrow(trial, "rule int, seconds double, rejected long").groupBy("rule")
    totals = tried.agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect()
    gain = {r.rule: r.rejected / max(r.seconds, 1e-9) for r in totals}
    return [rules[k] for k in sorted(range(len(rules)), key=lambda k: -gain.get(k, 0))]


def judge_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """The measures and the verdict of every row: ``(id_col, n_words, ..., base_failed, kept)``.

    ``kept`` is false for documents that fail the base limits and for those
    that break any of ``rules``. A NULL or empty text has no words and fails.
    Repeated rows are judged alike, further columns are ignored, and an empty
    table gives an empty result.
    """
    texts = _texts(docs, id_col, text_col)
    cascade = order_rules(texts, rules, sample_rows)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                m = Measures(text)
                passed = passes_all(m, BASE_RULES)
                counts = (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words)
                rows.append((*counts, not passed, passed and passes_all(m, cascade)))
            values = list(zip(*rows)) or [()] * 7
            types = [pa.int64()] * 5 + [pa.bool_()] * 2
            columns = [pa.array(v, t) for v, t in zip(values, types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", *VERDICT_COLUMNS])

    id_type = texts.schema["id"].dataType.simpleString()
    judged = texts.mapInArrow(judge, f"id {id_type}, {VERDICT_SCHEMA}")
    return judged.withColumnRenamed("id", id_col)


def keep_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """The rows of ``docs`` that pass the base limits and all ``rules``, with all their columns."""
    cascade = order_rules(_texts(docs, id_col, text_col), (*BASE_RULES, *rules), sample_rows)

    @F.pandas_udf("boolean")
    def passes(texts: pd.Series) -> pd.Series:
        return pd.Series([passes_all(Measures(text or ""), cascade) for text in texts], dtype=bool)

    return docs.where(passes(F.col(text_col).cast("string")))


def document_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and the rules' verdict for every stored document."""
    return judge_documents(read_table(spark, base_dir, "documents"))
