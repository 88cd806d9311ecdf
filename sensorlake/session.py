"""Session helpers: time zone, shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Every calendar field (date, hour, weekday) in this library is defined in UTC.
TIME_ZONE = "UTC"

# A side of a join is broadcast only when it is known to be at most this many
# rows; past it the join falls back to a shuffle (sort-merge) join.
BROADCAST_ROW_LIMIT = 200_000


def build_session(app_name: str = "sensorlake", master: str | None = None) -> SparkSession:
    """Create (or get) a session configured the way the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = (
        builder.config("spark.sql.session.timeZone", TIME_ZONE)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone so that dates and hours are UTC ones."""
    if spark.conf.get("spark.sql.session.timeZone") != TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", TIME_ZONE)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``.  Only when no folder is
    configured (a local session, a test) is a private temporary one created.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not conf_dir:
        conf_dir = tempfile.mkdtemp(prefix="sensorlake-")
    sc.setCheckpointDir(conf_dir)
    return (sc.getCheckpointDir() or conf_dir).rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used before a DataFrame feeds several downstream branches or an iterative
    loop, so that a lost executor recomputes from the written table, not from
    the source scan.  The plan runs once (an RDD checkpoint would run it a
    second time to save it), the table is columnar and compressed, and later
    reads prune columns and push filters into it.
    """
    spark = df.sparkSession
    path = work_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def shuffles_freed_early(spark: SparkSession) -> Iterator[None]:
    """Within it, each finished write or count gives back the disk space of its shuffles.

    Otherwise they stay until the driver happens to collect garbage, and a job
    of many writes holds the shuffles of all of them at once.  For jobs that
    run each DataFrame once: running one again repeats its shuffles.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def small_side(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint for a side whose row count has been checked.

    The count runs on the (already reduced) side only; above ``limit`` rows no
    hint is given and Catalyst/AQE choose a shuffle join.
    """
    n = df.count()
    return F.broadcast(df) if n <= limit else df


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add every column of a one-row aggregate to each row of ``df``.

    Each value is a scalar subquery: Spark computes the aggregate once (the
    subqueries over the same aggregate are merged) and inlines it as a
    constant, so no join is planned.  A second row fails the query instead of
    multiplying ``df``.
    """
    return df.withColumns({c: one_row.select(c).scalar() for c in one_row.columns})


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers (once per SparkContext).

    Operators that run pandas code on executors (grouped state, isolation
    forest, workbook reading) refer to functions of this package; the package
    is zipped from its installed location and added with ``addPyFile``.
    """
    import os
    import pathlib
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    root = pathlib.Path(__file__).resolve().parent
    folder = tempfile.mkdtemp(prefix="sensorlake-pkg-")
    archive = os.path.join(folder, f"{root.name}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for f in sorted(root.rglob("*.py")):
            z.write(f, f.relative_to(root.parent).as_posix())
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
