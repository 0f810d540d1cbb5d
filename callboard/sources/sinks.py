"""Writing results: report exports, quarantine tables and versioned tables.

Output folders come from the caller or from the session's shared checkpoint
folder (``spark.checkpoint.dir``), never from a machine-local temporary path,
so every executor of a cluster sees the same files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callboard.functions.params import Period


# What Spark names the partition folder of rows without a value.
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def work_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints and job outputs."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([work_root(spark), "callboard", *parts])


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "error") -> str:
    """Write ``df`` as a table with column names; CSV gets a header row.

    The default mode refuses to write over an existing folder.
    """
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)
    return path


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def export_path(out_dir: str, period: Period, prefix: str = "agent_scorecard") -> str:
    """The report folder: its name ends with both period dates."""
    return f"{out_dir.rstrip('/')}/{prefix}_{period.label}"


def export_report(df: DataFrame, out_dir: str, period: Period, prefix: str = "agent_scorecard",
                  fmt: str = "parquet") -> str:
    """Publish the report as the files of a folder named for the period, in place of earlier ones.

    The new files are written whole before anything changes. Then the earlier
    files move to the folder's ``_earlier`` part, which readers skip, and the
    new ones take their place; nothing is deleted. Returns the folder.
    """
    path = export_path(out_dir, period, prefix)
    run = uuid.uuid4().hex
    write_table(df, f"{path}/_new/{run}", fmt)
    fs, folder, jvm = _hadoop_fs(df.sparkSession, path)

    def move_files(source, target) -> None:
        fs.mkdirs(target)
        for status in fs.listStatus(source):
            name = status.getPath().getName()
            if name[0] not in "_." and not fs.rename(status.getPath(), jvm.org.apache.hadoop.fs.Path(target, name)):
                raise OSError(f"could not move {status.getPath()} to {target}")

    move_files(folder, jvm.org.apache.hadoop.fs.Path(f"{path}/_earlier/{run}"))
    move_files(jvm.org.apache.hadoop.fs.Path(f"{path}/_new/{run}"), folder)
    return path


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


class VersionedTable:
    """A table kept as numbered snapshot folders ``v=<n>`` under one root.

    A snapshot counts only once its write committed (Spark's ``_SUCCESS``
    marker), so a failed write leaves the table as it was, and readers always
    see one whole snapshot. Old snapshots stay for audit and rollback.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _numbers(self) -> list[int]:
        """Numbers of all snapshot folders, those of failed writes included, newest first."""
        fs, hroot, _ = _hadoop_fs(self.spark, self.root)
        if not fs.exists(hroot):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(hroot) if s.isDirectory()]
        return sorted((int(n[2:]) for n in names if n.startswith("v=")), reverse=True)

    def _is_committed(self, version: int) -> bool:
        fs, marker, _ = _hadoop_fs(self.spark, f"{self.path_of(version)}/_SUCCESS")
        return bool(fs.exists(marker))

    def versions(self) -> list[int]:
        """Numbers of the committed snapshots, oldest first."""
        return [v for v in reversed(self._numbers()) if self._is_committed(v)]

    def latest(self) -> int | None:
        return next(filter(self._is_committed, self._numbers()), None)

    def path_of(self, version: int) -> str:
        return f"{self.root}/v={version:08d}"

    def read(self, version: int | None = None) -> DataFrame:
        version = self.latest() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no committed snapshot under {self.root}")
        return self.spark.read.parquet(self.path_of(version))

    def commit(self, df: DataFrame) -> int:
        """Write ``df`` as the next snapshot and return its number."""
        # Numbers of failed attempts are skipped, never reused or removed.
        version = max(self._numbers(), default=0) + 1
        path = self.path_of(version)
        df.write.mode("error").parquet(path)
        return version


class BucketedTable:
    """A table of keyed rows in a fixed number of buckets, by a hash of the key.

    A merge reads and rewrites only the buckets that its rows fall in; the files
    of all others stay in use. The list of the buckets' folders is a versioned
    table itself, and committing it is what makes a merge take effect, so a
    failed merge changes nothing and readers see whole merges only. Choose
    ``buckets`` so that one holds about a gigabyte; a table keeps the number it
    was created with.
    """

    _BUCKET = "table_bucket"

    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: StructType, buckets: int = 32):
        self.spark, self.root = spark, root.rstrip("/")
        self.keys, self.schema, self.buckets = keys, schema, buckets
        self.index = VersionedTable(spark, f"{self.root}/index")

    def _folders(self) -> dict[int, str]:
        """The folder of each bucket that has rows."""
        version = self.index.latest()
        rows = [] if version is None else self.index.read(version).collect()  # one row per bucket
        if rows:
            self.buckets = rows[0].buckets
        return {r.bucket: r.folder for r in rows}

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/{f}" for f in folders])

    def read(self) -> DataFrame:
        """All rows; none before the first commit."""
        return self._read(list(self._folders().values()))

    def _bucket(self) -> Column:
        # Values are hashed as they are stored.
        keys = [F.col(k).cast(self.schema[k].dataType) for k in self.keys]
        return F.pmod(F.xxhash64(*keys), F.lit(self.buckets)).cast("int")

    def _write(self, rows: DataFrame) -> dict[int, str]:
        """Write rows to new bucket folders; returns them."""
        run = f"data/{uuid.uuid4().hex}"
        stored_rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields], self._bucket().alias(self._BUCKET))
        # Rows of a bucket go to one task, or to several where they are many.
        stored_rows.hint("rebalance", F.col(self._BUCKET)).write.partitionBy(self._BUCKET).parquet(f"{self.root}/{run}")
        fs, folder, _ = _hadoop_fs(self.spark, f"{self.root}/{run}")
        names = [s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()]
        return {int(n.split("=")[1]): f"{run}/{n}" for n in names if n.startswith(f"{self._BUCKET}=")}

    def _commit(self, folders: dict[int, str]) -> int:
        rows = [(b, self.buckets, f) for b, f in sorted(folders.items())]
        return self.index.commit(self.spark.createDataFrame(rows, "bucket int, buckets int, folder string").coalesce(1))

    def replace(self, rows: DataFrame) -> int:
        """Make ``rows`` the whole table."""
        return self._commit(self._write(rows))

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> int:
        """Put ``combine(current, rows)`` in place of the buckets that ``rows`` fall in.

        ``current`` holds those buckets' rows. ``rows`` is read twice and must be the same both times.
        """
        folders = self._folders()
        touched = {r[0] for r in rows.select(self._bucket()).distinct().collect()}  # at most one value per bucket
        written = self._write(combine(self._read([f for b, f in folders.items() if b in touched]), rows))
        if not written.keys() <= touched:
            raise RuntimeError("the merged rows changed while they were read; the table stays as it was")
        return self._commit({b: f for b, f in folders.items() if b not in touched} | written)


def fresh_run_path(spark: SparkSession, name: str) -> str:
    """A new output folder for one run of a job, under the shared work folder."""
    return work_path(spark, name, f"run-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the session's shared folder and read it back.

    This cuts the lineage: an executor lost later costs a re-read, not a recomputation, and
    steps that use the table twice compute it once.
    """
    path = fresh_run_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class BatchLog:
    """A table appended to one micro-batch at a time, safe to replay.

    Each batch is written to its own attempt folder ``b=<batch>/a=<id>``. A
    batch counts once one attempt of it committed; writing a batch that
    already committed does nothing, so a streaming query that replays a batch
    after a failure never adds its rows twice.
    """

    def __init__(self, spark: SparkSession, root: str, partition_by: tuple[str, ...] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_by = tuple(partition_by)
        self._committed: dict[int, str] = {}
        self._parts: dict[str, list[str]] = {}

    def _folder(self, batch_id: int) -> str:
        return f"{self.root}/b={batch_id:012d}"

    def _attempt(self, batch_id: int) -> str | None:
        """The folder of the batch's committed attempt, if it has one."""
        fs, folder, jvm = _hadoop_fs(self.spark, self._folder(batch_id))
        if not fs.exists(folder):
            return None
        attempts = sorted((s.getPath() for s in fs.listStatus(folder)), key=lambda p: p.getName())
        done = (p.toString() for p in attempts if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))
        return next(done, None)

    def committed(self) -> dict[int, str]:
        """The folder of every committed batch.

        A committed batch never changes, so each is looked up once and then remembered.
        """
        fs, hroot, _ = _hadoop_fs(self.spark, self.root)
        if not fs.exists(hroot):
            return {}
        names = [s.getPath().getName() for s in fs.listStatus(hroot) if s.isDirectory()]
        for batch in {int(n[2:]) for n in names if n.startswith("b=")} - self._committed.keys():
            path = self._attempt(batch)
            if path:
                self._committed[batch] = path
        return dict(self._committed)

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Write the batch unless it already committed; True when written."""
        if self._attempt(batch_id):
            return False
        writer = df.write.mode("error")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self._folder(batch_id)}/a={uuid.uuid4().hex}")
        return True

    def read(self, schema, values: Iterable | None = None) -> DataFrame:
        """Every committed batch. With ``partition_by``, ``schema`` must include those columns.

        ``values`` limits the rows to those values of the first of these columns; only their folders are listed and read.
        """
        paths = [p for _, p in sorted(self.committed().items())]
        if self.partition_by:
            # A batch with no rows has no partition folders; it adds nothing and
            # would not share the others' folder layout, so it is left out.
            wanted = None if values is None else {f"{self.partition_by[0]}={_NO_VALUE if v is None else v}" for v in values}
            found = {p: self._partitions(p) for p in paths}
            paths = ([p for p in paths if found[p]] if wanted is None
                     else [f"{p}/{part}" for p in paths for part in found[p] if part in wanted])
        if not paths:
            return self.spark.createDataFrame([], schema)
        if self.partition_by:
            # Read from the common root so that every attempt folder shares one
            # layout (b=, a=, then the partition columns); b and a are dropped.
            reader = self.spark.read.option("basePath", self.root)
            return reader.parquet(*paths).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        return self.spark.read.schema(schema).parquet(*paths)

    def _partitions(self, path: str) -> list[str]:
        """Names of a committed batch's folders, one per value of the first partition column."""
        if path not in self._parts:
            fs, hpath, _ = _hadoop_fs(self.spark, path)
            names = [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]
            self._parts[path] = [n for n in names if n.startswith(f"{self.partition_by[0]}=")]
        return self._parts[path]
