"""Shared storage for job outputs: run folders and versioned tables.

Outputs go under the folder the cluster names in ``spark.checkpoint.dir`` (shared by all
executors). Only a local-mode session without that setting gets a private temporary folder,
so laptops and tests work while a cluster job never writes to one machine's disk.
Versions are never overwritten: each write goes to a fresh attempt folder and a version
counts as published only once its commit marker exists.
"""

from __future__ import annotations

import json
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_COMMIT = "_PUBLISHED.json"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's outputs (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.getCheckpointDir():
        # Set earlier in this session; the context adds one subfolder of its own.
        root = sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the cluster before running jobs"
            )
        # spark.checkpoint.dir cannot change once the session runs; the context's folder can.
        root = tempfile.mkdtemp(prefix="vitrina-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/vitrina/{job}/run-{uuid.uuid4().hex[:12]}"


def written(rows: DataFrame, job: str, name: str) -> DataFrame:
    """``rows`` written as table ``name`` of a new run of ``job``, and read from there: what several
    steps use is computed once, and a lost executor costs no more than the steps after it."""
    path = f"{run_folder(rows.sparkSession, job)}/{name}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a commit marker or a report) through the Hadoop file system."""
    fs, jpath = _hadoop_fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or None when it does not exist."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder`` (empty when it does not exist)."""
    fs, jpath = _hadoop_fs(spark, folder)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath)]


class VersionedTable:
    """A table published as numbered versions under ``root``.

    ``publish(df, version)`` writes ``df`` into a new attempt folder and then writes the
    version's commit marker; a version whose marker exists is never written again, so a
    replayed micro-batch or a rerun job is skipped rather than applied twice.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _marker(self, version: int) -> str:
        return f"{self.root}/v={version:012d}/{_COMMIT}"

    def info(self, version: int) -> dict | None:
        raw = read_text(self.spark, self._marker(version))
        return None if raw is None else json.loads(raw)

    def is_published(self, version: int) -> bool:
        return self.info(version) is not None

    def listed(self) -> list[int]:
        """Version numbers that have a folder, published or not, in ascending order."""
        return sorted(int(n[2:]) for n in list_names(self.spark, self.root) if n.startswith("v="))

    def versions(self) -> list[int]:
        return [v for v in self.listed() if self.is_published(v)]

    def latest(self, below: int | None = None) -> int | None:
        """Greatest published version (below ``below`` when given); reads markers from the
        top down, so a long-lived table costs one marker read, not one per version."""
        for v in reversed(self.listed()):
            if (below is None or v < below) and self.is_published(v):
                return v
        return None

    def publish(
        self,
        df: DataFrame,
        version: int,
        meta: dict | None = None,
        partition_by: list[str] | None = None,
    ) -> bool:
        """Write ``df`` as ``version``; returns False when the version already exists."""
        if self.is_published(version):
            return False
        attempt = f"{self.root}/v={version:012d}/attempt-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(attempt)
        info = {"version": version, "path": attempt, **(meta or {})}
        write_text(self.spark, self._marker(version), json.dumps(info))
        return True

    def read(self, version: int | None = None) -> DataFrame:
        if version is None:
            version = self.latest()
        info = None if version is None else self.info(version)
        if info is None:
            raise FileNotFoundError(f"no published version under {self.root}")
        if "buckets" in info:
            return _read_buckets(self.spark, info, None)
        return self.spark.read.parquet(info["path"])


def _read_buckets(spark: SparkSession, info: dict, buckets: list[int] | None) -> DataFrame:
    """Rows of a bucketed version's manifest, only of ``buckets`` when given."""
    wanted = None if buckets is None else {str(b) for b in buckets}
    held = [p for b, p in sorted(info["buckets"].items()) if wanted is None or b in wanted]
    paths = [path for p in held for path in ([p] if isinstance(p, str) else p)]
    schema = StructType.fromJson(json.loads(info["schema"]))
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


# Hash buckets of a keyed table, the unit a micro-batch rewrites: at least MIN_BUCKETS, and
# about ROWS_PER_BUCKET rows each at the size the table starts with.
MIN_BUCKETS = 16
MAX_BUCKETS = 1 << 16
ROWS_PER_BUCKET = 1_000_000
_BUCKET = "__bucket"


def buckets_for(rows: int) -> int:
    """Bucket count for a keyed table of ``rows`` rows."""
    return max(MIN_BUCKETS, min(MAX_BUCKETS, -(-rows // ROWS_PER_BUCKET)))


class BucketedTable(VersionedTable):
    """A keyed table whose versions are sets of hash buckets of the key.

    ``publish_buckets(df, version, base)`` writes only the buckets the rows of ``df`` fall in;
    every other bucket of the new version is the folder of version ``base``, shared by
    reference through the version's manifest. A job that changes a few keys therefore reads
    and rewrites those keys' buckets, not the whole table. Old folders stay as long as a
    version names them; nothing is overwritten.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str],
                 n_buckets: int = MIN_BUCKETS):
        super().__init__(spark, root)
        self.keys = keys
        self.n_buckets = n_buckets
        latest = self.latest()
        if latest is not None:
            # the bucket count of an existing table wins, so versions stay comparable
            self.n_buckets = int(self.info(latest)["n_buckets"])

    def bucket(self) -> Column:
        """Bucket number of a row, from its key columns."""
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.n_buckets)).cast("int")

    def publish_buckets(self, df: DataFrame, version: int, base: int | None,
                        meta: dict | None = None, add: bool = False) -> bool:
        """Write the buckets of ``df`` as ``version``; the other buckets come from ``base``.

        ``df`` must hold every row of each bucket it touches, unless ``add`` is set: then its rows
        come on top of those that ``base`` has. Returns False when the version already exists.
        """
        if self.is_published(version):
            return False
        attempt = f"{self.root}/v={version:012d}/attempt-{uuid.uuid4().hex[:12]}"
        # one task per bucket, so each bucket folder holds one file
        df.withColumn(_BUCKET, self.bucket()).repartition(_BUCKET).write.mode("errorifexists") \
            .partitionBy(_BUCKET).parquet(attempt)
        buckets = dict(self.info(base)["buckets"]) if base is not None else {}
        prefix = f"{_BUCKET}="
        for name in list_names(self.spark, attempt):
            if name.startswith(prefix):
                number, path = str(int(name[len(prefix):])), f"{attempt}/{name}"
                held = buckets.get(number, []) if add else []
                buckets[number] = [*([held] if isinstance(held, str) else held), path] if held else path
        info = {"version": version, "path": attempt, "n_buckets": self.n_buckets,
                "schema": df.schema.json(), "buckets": buckets, **(meta or {})}
        write_text(self.spark, self._marker(version), json.dumps(info))
        return True

    def read(self, version: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """Rows of ``version`` (default latest), only of ``buckets`` when given."""
        if version is None:
            version = self.latest()
        info = None if version is None else self.info(version)
        if info is None:
            raise FileNotFoundError(f"no published version under {self.root}")
        if "buckets" not in info:
            return super().read(version)
        return _read_buckets(self.spark, info, buckets)
