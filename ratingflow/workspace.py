"""Where jobs write their tables.

Jobs write intermediate and result tables under the shared folder the cluster
names in ``spark.checkpoint.dir``; writing a table both publishes a result and cuts
the lineage of the plans that read it. Every job run gets a fresh folder, and the
library never deletes anything it did not create in that run.

Hold-out splits and effect tables are reused within one Spark application: the
first job that needs the split of a given input writes it, later jobs read it.
"""

from __future__ import annotations

import hashlib
import tempfile
from contextlib import contextmanager
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCK = threading.Lock()
_MEMO: dict[tuple, object] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session.

    On a cluster the folder must be set (``spark.checkpoint.dir``). A local-mode
    session without one (a single machine, e.g. a notebook or a test) gets a fresh
    folder of its own.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: ratingflow jobs write their tables under "
                "the cluster's shared checkpoint folder"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ratingflow-"))
        base = spark.sparkContext.getCheckpointDir()
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return f"{shared_dir(spark)}/ratingflow/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, tables_dir: str, feed: str, *base: str) -> str:
    """The folder of a streaming job over the table ``feed``: the same in every run.

    A restarted job finds its checkpoint there and goes on where it stopped. New deliveries
    are new files in the feed's folder. A feed that is a single file is a delivery of its
    own: once it is replaced, it starts anew. So does the job if a table in ``base``, which
    its result builds on, is replaced.
    """
    state: list[object] = [f"{tables_dir.rstrip('/')}/{feed}"]
    if not list_files(spark, f"{state[0]}.parquet/*"):
        state += list_files(spark, f"{state[0]}.parquet")
    state += [input_version(spark, tables_dir, table) for table in base]
    return f"{shared_dir(spark)}/ratingflow/{job}/{hashlib.md5(repr(state).encode()).hexdigest()}"


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Apply SQL settings for the duration of a block, then restore them."""
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


# Open writers per task for a table partitioned on a few values (e.g. train/test):
# rows go straight to their partition's file instead of being sorted first.
FEW_PARTITION_WRITERS = "4"

# Ratings take about ten bytes each in files and shuffles and many times that in a task's memory, so the
# usual sizes would give a task more than ten million rows.
NARROW_ROWS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                max_records_per_file: int | None = None) -> DataFrame:
    """Write ``df`` as parquet at ``path`` and return a DataFrame reading it back.

    ``partition_by`` is meant for columns with a handful of values (sides of a
    split, draw states); each task then keeps one open file per value.
    """
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    settings = {"spark.sql.maxConcurrentOutputFileWriters": FEW_PARTITION_WRITERS} if partition_by else {}
    with session_conf(df.sparkSession, settings):
        w.parquet(path)
    # Read back with the written schema: an empty partitioned table has no files.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_narrow(df: DataFrame, path: str, **options) -> DataFrame:
    """``write_table`` for what is made of very many short rows, such as ratings: a task gets fewer bytes of them."""
    with session_conf(df.sparkSession, NARROW_ROWS):
        return write_table(df, path, **options)


def list_files(spark: SparkSession, pattern: str) -> list[tuple[str, int, int]]:
    """Path, size and modification time of the files and folders that match ``pattern``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return [(f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in found]


def input_version(spark: SparkSession, tables_dir: str, table: str = "*") -> tuple:
    """The folder and the state of its tables' files: differs once any of them is replaced."""
    base = f"{tables_dir.rstrip('/')}/{table}.parquet"
    files = list_files(spark, base) + list_files(spark, f"{base}/*")
    return tables_dir.rstrip("/"), hashlib.md5(repr(sorted(files)).encode()).hexdigest()


def memo_get(spark: SparkSession, key: tuple):
    app = spark.sparkContext.applicationId
    with _LOCK:
        return _MEMO.get((app,) + key)


def memo_put(spark: SparkSession, key: tuple, value) -> None:
    app = spark.sparkContext.applicationId
    with _LOCK:
        _MEMO[(app,) + key] = value


def memoized(spark: SparkSession, key: tuple, build):
    """Return the cached value for ``key`` or build, cache and return it."""
    hit = memo_get(spark, key)
    if hit is not None:
        return hit
    value = build()
    memo_put(spark, key, value)
    return value


def forget(spark: SparkSession) -> None:
    """Drop every cached split, fit and count of this Spark application."""
    app = spark.sparkContext.applicationId
    with _LOCK:
        for key in [k for k in _MEMO if k[0] == app]:
            del _MEMO[key]
