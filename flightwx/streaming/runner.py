"""Running incremental jobs on Structured Streaming.

A job reads newly landed files as a stream and hands each micro-batch to a function. The
file source records consumed files in the checkpoint, so a restart resumes without loss
or repeats, and no new files means an empty run. ``foreachBatch`` is at-least-once, so
every batch function here is idempotent: it overwrites a folder named by the query and the
batch, or recomputes and overwrites the partitions its rows touch. The query's id belongs to
its checkpoint, so a job with a new checkpoint adds to a table and never replaces its rows."""

from __future__ import annotations

from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightwx.sources.files import LANDED_FILE, archive_files, has_data


def run_batches(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                available_now: bool = True, processing_time: str | None = None,
                name: str | None = None, archive: tuple[str, str] | None = None) -> StreamingQuery:
    """Apply ``fn`` to every micro-batch. With ``available_now`` (the default) all files landed
    so far are processed and the query stops, as a scheduled three-hourly run does; otherwise
    it keeps running with ``processing_time`` triggers (for example ``'3 hours'``).

    archive: the landing folder of the stream's files and a folder that they are moved to once the run has
    ended and all its batches are committed; only with ``available_now``. Each batch notes its files beside the
    checkpoint, so files that a stopped run left behind are moved by the next one."""
    consumed = f"{checkpoint.rstrip('/')}_consumed"

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        if LANDED_FILE not in batch.columns:
            return fn(batch, batch_id)
        if archive is None:
            return fn(batch.drop(LANDED_FILE), batch_id)
        seen = Observation()
        fn(batch.observe(seen, F.collect_set(LANDED_FILE).alias("path")).drop(LANDED_FILE), batch_id)
        try:
            files = batch.sparkSession.createDataFrame([(f,) for f in seen.get["path"]], "path string")
        except Py4JJavaError:  # no result: adaptive execution dropped the observed part, as none of its rows were left
            files = batch.select(F.col(LANDED_FILE).alias("path")).distinct()
        write_batch_folder(files.coalesce(1), consumed, batch_id)

    def move_consumed() -> None:
        noted = read_if_exists(stream.sparkSession, consumed) if archive else None
        if noted is not None:
            archive_files(stream.sparkSession, *archive, noted)

    w = stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "3 hours")
    q = w.start()
    if available_now:
        q.awaitTermination()
        move_consumed()
    return q


def batch_name(spark: SparkSession, batch_id: int) -> str:
    """Name of a batch, unique to its query and so to its checkpoint."""
    return f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def write_batch_folder(df: DataFrame, table: str, batch_id: int) -> None:
    """Write a batch's rows under ``table/batch_id=<query>-<id>``, replacing that folder, so a
    replayed batch leaves the same rows."""
    df.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={batch_name(df.sparkSession, batch_id)}")


def distinct_values(df: DataFrame, column: str) -> list:
    """Distinct values of a low-cardinality column of one batch (days, windows): the list of
    partitions the batch touches. Bounded by the calendar, not by the row count."""
    return [r[0] for r in df.select(column).distinct().collect()]


def partition_filter(column: str, values: list):
    """Filter selecting partitions ``values`` of ``column``, NULL included when listed."""
    present = [v for v in values if v is not None]
    cond = F.col(column).isin(present) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(column).isNull()
    return cond


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing has been written there. Any other trouble in
    reading it is raised: taking it for an empty table would lose the stored rows."""
    return spark.read.parquet(path) if has_data(spark, path) else None


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by writing it to the session's checkpoint folder, so it can
    replace the very partitions it was read from."""
    return df.checkpoint(eager=True)
