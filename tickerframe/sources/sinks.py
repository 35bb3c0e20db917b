"""Publish tables and views.

Tables are replaced whole, but only once the new content is fully written and
non-empty: a job writes it once, to a new folder beside the target, counts the
rows with an ``Observation`` while writing, and then renames the folder into
place. An empty result or a failed write leaves the previous table untouched.
Bucketed tables likewise write new folders first and publish them last.
"""

from __future__ import annotations

import json
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def work_dir(spark: SparkSession) -> str:
    """Shared scratch folder of the cluster: the session's checkpoint directory.

    Jobs that cut lineage, keep stream progress or stage tables write below
    it, so every executor sees the files. It is read from the session
    (``SparkContext.setCheckpointDir`` or ``spark.checkpoint.dir``). Only in
    local mode, where driver and executors share one machine, is a fresh
    folder made when neither is set.
    """
    sc = spark.sparkContext
    sc_dir = sc.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return (sc.getCheckpointDir() or conf_dir).rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickerframe-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path below the shared work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def _remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this module created in the same call."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def write_table(df: DataFrame, path: str, sort_by: list[str] | None = None) -> int:
    """Write ``df`` as Parquet to a new ``path`` and return its row count.

    ``sort_by`` sorts within partitions, which costs nothing after a window
    stage on the same keys and lets min/max statistics prune row groups.
    """
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    out.write.mode("errorifexists").parquet(path)
    return int(obs.get["rows"])


def replace_table(
    df: DataFrame, target: str, sort_by: list[str] | None = None, keep_when_empty: bool = True
) -> int:
    """Replace the Parquet table at ``target`` whole and return its row count.

    When ``df`` has no rows the previous table stays, unless
    ``keep_when_empty`` is off, as for reports of rejects. ``df`` may read
    ``target`` itself. The new files are written once and keep the ranges that
    ``df`` is partitioned by. The table replaced stays beside the new one, in a
    folder named ``<target>.previous-<id>``, until its owner removes it.
    """
    spark, own = df.sparkSession, uuid.uuid4().hex
    fresh = f"{target.rstrip('/')}.new-{own}"
    rows = write_table(df, fresh, sort_by)
    if rows == 0 and keep_when_empty:
        _remove_own(spark, fresh)
        return 0
    if path_exists(spark, target):
        _rename(spark, target, f"{target.rstrip('/')}.previous-{own}")
    _rename(spark, fresh, target)
    return rows


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, hpath = _fs(spark, source)
    if not fs.rename(hpath, spark._jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"could not rename {source} to {target}")


def publish_views(relations: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Expose each relation under its name as a temporary view for ``spark.sql``."""
    for name, df in relations.items():
        df.createOrReplaceTempView(name)
    return relations


class SnapshotTable:
    """A table kept as numbered full snapshots below one root folder.

    Plain Parquet has no ``MERGE``, so an upsert writes the new content to the
    next snapshot folder and readers take the newest complete one. A snapshot
    is complete once Spark's commit marker is present. Writing snapshot ``n``
    again replaces it, which makes a retried micro-batch or refresh step
    idempotent, and a step never writes over a path it reads.
    """

    MARKER = "_SUCCESS"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, version: int) -> str:
        return f"{self.root}/v{version:010d}"

    def versions(self) -> list[int]:
        fs, hpath = _fs(self.spark, self.root)
        if not fs.exists(hpath):
            return []
        found = []
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
                marker = self.spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), self.MARKER)
                if fs.exists(marker):
                    found.append(int(name[1:]))
        return sorted(found)

    def latest(self, before: int | None = None) -> int | None:
        """The newest complete snapshot, optionally older than ``before``."""
        vs = [v for v in self.versions() if before is None or v < before]
        return vs[-1] if vs else None

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.latest() if version is None else version
        return None if v is None else self.spark.read.parquet(self.path(v))

    def write(self, df: DataFrame, version: int, sort_by: list[str] | None = None) -> None:
        out = df.sortWithinPartitions(*sort_by) if sort_by else df
        out.write.mode("overwrite").parquet(self.path(version))


class BucketedTable:
    """A table stored in hash buckets of one key column, replaced bucket by bucket.

    Every write goes to a folder of its own, ``root/data/version=<id>``, with a
    folder ``key_bucket=<n>`` for each bucket it holds. A manifest, a small
    numbered file written last, names the version of every bucket; readers
    take the newest manifest and only the folders it lists. A step that stops
    half way has published nothing, so the table is as it was before, and a
    rerun starts from there. The cost of a step follows the keys it touches.

    ``buckets`` holds for a new table; a stored one keeps its own number. A new
    table without a given number gets it from :meth:`size_for`.
    """

    BUCKET = "key_bucket"

    # Rows that a bucket should hold when the table is new, and the fewest and most buckets.
    BUCKET_ROWS = 1_000_000
    FEWEST, MOST = 32, 16_384

    def __init__(self, spark: SparkSession, root: str, key: str = "ticker", buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        stored = self._manifest()
        self.fixed = stored is not None or buckets is not None
        self.buckets = stored["buckets"] if stored else buckets or self.FEWEST

    def size_for(self, rows: int) -> None:
        """Choose the number of buckets for a new table of about so many rows; others keep theirs."""
        if not self.fixed:
            self.buckets = min(max(rows // self.BUCKET_ROWS, self.FEWEST), self.MOST)
            self.fixed = True

    def align_with(self, other: BucketedTable) -> None:
        """Take over the buckets of a table with the same keys, if this one is new."""
        if self._manifest() is None:
            self.buckets, self.fixed = other.buckets, True

    @property
    def data_path(self) -> str:
        return f"{self.root}/data"

    def _manifest_numbers(self) -> list[int]:
        fs, folder = _fs(self.spark, f"{self.root}/manifests")
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(int(n.removesuffix(".json")) for n in names if n.removesuffix(".json").isdigit())

    def _manifest(self) -> dict | None:
        """``{"buckets": number, "versions": {bucket: version}}`` as last published, or None."""
        numbers = self._manifest_numbers()
        if not numbers:
            return None
        text = self.spark.read.text(f"{self.root}/manifests/{numbers[-1]:010d}.json", wholetext=True).first()[0]
        return json.loads(text)

    def _publish(self, versions: dict[str, str]) -> None:
        numbers = self._manifest_numbers()
        current = self._manifest() or {"versions": {}}
        content = {"buckets": self.buckets, "versions": current["versions"] | versions}
        fresh = f"{self.root}/manifests/new-{uuid.uuid4().hex}"
        fs, hpath = _fs(self.spark, fresh)
        out = fs.create(hpath)
        out.write(bytearray(json.dumps(content).encode()))
        out.close()
        _rename(self.spark, fresh, f"{self.root}/manifests/{(numbers[-1] if numbers else 0) + 1:010d}.json")

    def bucket_of(self, col: str | None = None):
        """The bucket number of a key column."""
        return F.pmod(F.xxhash64(F.col(col or self.key)), F.lit(self.buckets)).cast("int")

    def with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.BUCKET, self.bucket_of())

    def read(self) -> DataFrame | None:
        """The whole table without the bucket column, or None before the first write."""
        rows = self.read_buckets(list(range(self.buckets)))
        return None if rows is None else rows.drop(self.BUCKET)

    def read_buckets(self, buckets: list[int]) -> DataFrame | None:
        """Rows of the listed buckets, with the ``key_bucket`` column; None if none is stored.

        Only the folders of those buckets are listed and read.
        """
        versions = (self._manifest() or {"versions": {}})["versions"]
        paths = [f"{self.data_path}/version={versions[str(b)]}/{self.BUCKET}={b}" for b in buckets if str(b) in versions]
        if not paths:
            return None
        return self.spark.read.option("basePath", self.data_path).parquet(*paths).drop("version")

    def buckets_of(self, df: DataFrame) -> list[int]:
        """The buckets holding the keys of ``df``: at most ``buckets`` numbers, gathered on the driver."""
        rows = df.select(self.bucket_of().alias(self.BUCKET)).distinct().collect()
        return sorted(r[0] for r in rows)

    def replace_buckets(self, df: DataFrame, sort_by: list[str] | None = None) -> None:
        """Replace the buckets present in ``df`` (which carries ``key_bucket``) by its rows.

        ``df`` may read this table. Rows are rebalanced by bucket, so a large
        bucket is written by several tasks and small ones share a task.
        """
        version = f"v{uuid.uuid4().hex}"
        path = f"{self.data_path}/version={version}"
        out = df.hint("rebalance", self.BUCKET)
        out = out.sortWithinPartitions(self.BUCKET, *(sort_by or []))
        out.write.mode("errorifexists").partitionBy(self.BUCKET).parquet(path)
        fs, folder = _fs(self.spark, path)
        names = [f.getPath().getName() for f in fs.listStatus(folder) if f.isDirectory()]
        written = [n.removeprefix(f"{self.BUCKET}=") for n in names if n.startswith(f"{self.BUCKET}=")]
        self._publish(dict.fromkeys(written, version))
