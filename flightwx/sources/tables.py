"""Reading the stored tables and preparing the session.

Every reader takes the folder that holds the tables; nothing here names a fixed location.
Parquet is self-describing, so no schema inference pass is made, and selecting the declared
columns lets Spark prune the rest at the scan."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from flightwx.schemas import (
    AIRPORT_SITE_SCHEMA,
    FLIGHT_POLL_SCHEMA,
    FLIGHT_SNAPSHOT_COLUMNS,
    FORECAST_POLL_SCHEMA,
    FORECAST_ROW_COLUMNS,
)


def prepare_session(spark: SparkSession) -> SparkSession:
    """Settings every job here relies on: UTC session time (stored times are UTC instants
    and wall-clock values are read in UTC), adaptive execution (runtime join choice,
    partition coalescing and skew splitting), and listings of many folders by a few tasks a core
    (by default each folder has its own task, which takes longer to start than to list it)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(4 * spark.sparkContext.defaultParallelism))
    return spark


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def flight_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """One flight as seen in one poll: 31 feed columns, ``fetched_at`` and ``source_file``."""
    return read_table(spark, root, "flight_snapshots").select(*FLIGHT_SNAPSHOT_COLUMNS)


def forecast_rows(spark: SparkSession, root: str) -> DataFrame:
    """One slot as predicted in one forecast poll: 21 feed columns and the poll envelope."""
    return read_table(spark, root, "forecast_rows").select(*FORECAST_ROW_COLUMNS)


def airport_sites(spark: SparkSession, root: str) -> DataFrame:
    """The fixed airport list, also the forecast sites."""
    return read_table(spark, root, "airport_sites").select(*AIRPORT_SITE_SCHEMA.names)


def flight_polls(spark: SparkSession, root: str) -> DataFrame:
    """Stored flight-feed responses, one per poll."""
    return read_table(spark, root, "flight_polls").select(*FLIGHT_POLL_SCHEMA.names)


def forecast_polls(spark: SparkSession, root: str) -> DataFrame:
    """Stored forecast responses, one per poll."""
    return read_table(spark, root, "forecast_polls").select(*FORECAST_POLL_SCHEMA.names)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). Intermediate tables and stream state go there, never to a machine-local
    folder. On a local master with no folder set, a new temporary folder is used and set as
    the session's checkpoint folder (every task runs on this machine); on a cluster the
    setting is required."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    import tempfile

    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="flightwx-"))
    return spark.sparkContext.getCheckpointDir()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for ``name`` under the shared folder."""
    return os.path.join(shared_dir(spark), "flightwx", f"{name}-{uuid.uuid4().hex[:12]}")


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder, for frames that several jobs read."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
