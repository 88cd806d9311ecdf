"""Running streaming jobs: file-backed sources and an idempotent per-batch sink.

The stream transformations in this package take any streaming DataFrame
(a Kafka topic, a folder of files); ``table_stream`` reads a table folder as a
file stream so the same jobs run over landed data.  ``run_to_batches``
executes a query with ``foreachBatch``, writing every micro-batch to its own
``batch_id=N`` folder with overwrite, so a retried batch replaces its own
output instead of duplicating it, and the checkpoint makes a restart resume
where it stopped.
"""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.listener import StreamingQueryListener

from ..session import ensure_utc, ship_package, work_path
from ..tables import table_path


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream one table found in ``folder``: a folder of part files, or a single ``<name>.parquet`` file."""
    ensure_utc(spark)
    ship_package(spark)
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_directory(spark, path):
        return reader.parquet(path)
    # A single file: stream its folder, keeping only that file name.
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(folder)


def folder_stream(spark: SparkSession, path: str, schema, max_files: int | None = 1) -> DataFrame:
    """Stream a folder of Parquet part files, ``max_files`` per micro-batch."""
    ensure_utc(spark)
    ship_package(spark)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_to_batches(
    stream: DataFrame,
    out: str,
    checkpoint: str,
    mode: str = "append",
    on_batch: Callable[[DataFrame, int], None] | None = None,
    trigger: dict | None = None,
    query_name: str | None = None,
    partition_by: str | None = None,
    wait: bool = True,
):
    """Run ``stream`` until the available input is consumed; each batch goes to ``out/batch_id=N``.

    With ``partition_by``, folders are by that column first, and a batch that
    runs again replaces only its own rows in them.  Returns the finished
    ``StreamingQuery``, or the running one without ``wait``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if on_batch is not None:
            batch = batch.persist()  # used twice
        if partition_by:
            rows = batch.withColumn("batch_id", F.lit(batch_id)).write.partitionBy(partition_by, "batch_id")
            rows.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(out)
        else:
            batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        if on_batch is not None:
            on_batch(batch, batch_id)
            batch.unpersist()

    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    if not wait:
        return query
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


class LateRows(StreamingQueryListener):
    """Counts the rows that each query drops behind its watermark, over all of its batches.

    A query itself remembers only its most recent progress reports.
    """

    def __init__(self) -> None:
        self.dropped: Counter[str] = Counter()
        self._ended: dict[str, threading.Event] = {}

    def onQueryStarted(self, event) -> None:
        self._ended.setdefault(str(event.runId), threading.Event())

    def onQueryProgress(self, event) -> None:
        late = (op.numRowsDroppedByWatermark for op in event.progress.stateOperators)
        self.dropped[str(event.progress.runId)] += sum(late)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self._ended.setdefault(str(event.runId), threading.Event()).set()

    def of(self, query, seconds: float = 60) -> int:
        """Rows dropped by a query that has ended; its last reports may take a moment."""
        run = str(query.runId)
        if not self._ended.setdefault(run, threading.Event()).wait(seconds):
            raise TimeoutError(f"no final report of query {run}")
        return self.dropped[run]


def read_batches(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """All written micro-batch outputs with their ``batch_id`` (empty when no batch ran).

    Only a folder that does not exist counts as "no batch"; an unreadable one raises.
    """
    try:
        return spark.read.parquet(out)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())]))


def last_batch(df: DataFrame) -> DataFrame:
    """Rows of the newest micro-batch (complete-mode outputs hold the full result each time)."""
    newest = df.agg(F.max("batch_id")).scalar()
    return df.where(F.col("batch_id") == newest).drop("batch_id")


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """For update-mode outputs: the newest version of each key's row."""
    cols = [c for c in df.columns if c not in keys and c != "batch_id"]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r"))
    return latest.select(*keys, "_r.*")


def scratch(spark: SparkSession, name: str) -> tuple[str, str]:
    """(output folder, checkpoint folder) for one run under the shared checkpoint root."""
    base = work_path(spark, name)
    return f"{base}/out", f"{base}/checkpoint"
