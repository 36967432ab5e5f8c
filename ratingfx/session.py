"""Session helpers: a sensible local session, the shared work folder and
lineage cutting.

Long chains of dependent aggregates (each effect depends on all earlier
ones) make lazy plans grow quickly. Materialised steps are written to the
folder the cluster names in ``spark.checkpoint.dir`` (a shared file system
on a real cluster), so they survive the loss of any executor.
"""

from __future__ import annotations

import functools
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Files that a task may write at a time when a table is partitioned by values.
OPEN_FILES = 8


def local_session(app: str = "ratingfx", cores: str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """A local session tuned for small inputs. Adaptive execution stays on so
    that joins re-plan at run time (broadcast or sort-merge, skew splitting)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]").appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder.

    Taken from ``spark.checkpoint.dir`` (or an earlier ``setCheckpointDir``).
    In local mode, where this machine is the whole cluster, an unset folder
    is replaced by a fresh temporary one; on a cluster it stays None."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratingfx-"))
        return sc.getCheckpointDir()
    return None


def require_shared_dir(spark: SparkSession) -> str:
    found = shared_dir(spark)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return found


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run's written tables."""
    return f"{require_shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def table_state(spark: SparkSession, path: str) -> tuple[int, int]:
    """Size and time of the last change of a table's files."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    changed = max((f.getModificationTime() for f in files.listStatus(folder)), default=0)
    return files.getContentSummary(folder).getLength(), changed


@contextmanager
def _open_writers(spark: SparkSession) -> Iterator[None]:
    """Lets a task write a file per partition value side by side. Otherwise it
    would first sort all its rows by that value, on disk if there are many."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at a new path and return the table read back.

    Reading back cuts the lineage: later stages start from the files. With
    ``partition_by`` a filter on those columns prunes whole folders."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        with _open_writers(df.sparkSession):
            writer.partitionBy(*partition_by).parquet(path)
    else:
        writer.parquet(path)
    # With its schema, a table can be read even if no row was written.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once to a new folder under the shared folder and read it
    back; without a shared folder, persist it instead.

    A written table survives the loss of any executor and its plan starts
    from the files. (A reliable ``checkpoint()`` would compute the frame
    twice: once for the action and once more to write it.)"""
    if shared_dir(df.sparkSession):
        path = new_run_dir(df.sparkSession, "stage")
        if _steps():
            _steps()[-1].append((df.sparkSession, path))
        return write_table(df, path)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def in_buckets(df: DataFrame, column: str) -> DataFrame:
    """Writes ``df`` in as many buckets by ``column`` as Spark makes partitions
    in a shuffle. Joins and groupings by that column then need no shuffle."""
    spark = df.sparkSession
    path, name = new_run_dir(spark, "buckets"), f"buckets_{uuid.uuid4().hex}"
    if _steps():
        _steps()[-1].append((spark, path))
    df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), column).option("path", path).saveAsTable(name)
    table = spark.table(name)
    # The files stay; the catalogue was only needed to learn of the buckets.
    spark.sql(f"DROP TABLE {name}")
    return table


_running = threading.local()


def _steps() -> list[list[tuple[SparkSession, str]]]:
    """The folders that each running self-cleaning job has written so far."""
    return _running.__dict__.setdefault("steps", [])


def self_cleaning(job: Callable) -> Callable:
    """Makes ``job`` remove the tables that it wrote by ``cut_lineage`` once it
    is done. A DataFrame that it returns is written first, so only the result
    stays in the shared folder."""
    @functools.wraps(job)
    def run(*args, **kwargs):
        _steps().append([])
        try:
            result = job(*args, **kwargs)
            if isinstance(result, DataFrame):
                made = _steps()[-1]
                _steps()[-1] = []
                try:
                    result = cut_lineage(result)
                    kept = _steps()[-1]
                finally:
                    _steps()[-1] = made
                if len(_steps()) > 1:
                    _steps()[-2].extend(kept)
            return result
        finally:
            _remove(_steps().pop())
    return run


def _remove(steps: list[tuple[SparkSession, str]]) -> None:
    for spark, path in steps:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def drop_earlier_steps() -> None:
    """Removes what the running self-cleaning job wrote by ``cut_lineage``, but
    for the last table. For loops that rewrite a large table in each turn."""
    if _steps():
        _remove(_steps()[-1][:-1])
        del _steps()[-1][:-1]


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows.

    Reads at most ``max_rows + 1`` rows, so the check stays cheap even on a
    huge input; it is the size guard in front of every broadcast."""
    return df.limit(max_rows + 1).count() <= max_rows


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread an input that arrives in fewer partitions than the cluster has
    cores (one small file, one row group) before CPU-heavy stages. Inputs
    that are already split finely are returned as they are, with no shuffle."""
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)
