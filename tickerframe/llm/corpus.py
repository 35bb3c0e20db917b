"""Reading stored corpus tables, word splitting and lineage cuts shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerframe.sources.sinks import new_work_path, work_dir

# A word is a run of characters other than the space and tab to carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the folder all executors share.

    A lost executor then costs a reread, not a recomputation, and later steps
    see the same rows in the same partitions.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_table(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read again.

    Unlike a checkpoint the table has a known size, by which Spark decides
    whether a join may broadcast it.
    """
    path = new_work_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def byte_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8; ``bytes.split`` separates at exactly the white space of ``WORD_PATTERN``."""
    return text.encode("utf-8", "surrogatepass").split() if text else []
