"""Landed files and warehouse tables: headered CSV written the way the collectors land it,
read back with a declared schema, and Parquet tables that are appended to or have some of
their partitions replaced.

CSV options are shared by the writer and every reader so values round-trip exactly:
microsecond timestamps with their offset, multi-line quoted strings, leading and trailing
spaces kept, and NULL as an empty field."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightwx.functions.columns import folder_stamp, snapshot_stamp, snapshot_time
from flightwx.schemas import FLIGHT_FEED_SCHEMA, FORECAST_FEED_SCHEMA

CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",  # refuse files whose header has other columns or another order
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

#: For writing very many small files. On a local or mounted disk Hadoop adds a checksum file to each file, which
#: costs more than a small file itself. The settings change nothing on other file systems.
WITHOUT_CHECKSUM_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def land_snapshots(df: DataFrame, path: str, columns: Sequence[str], stamp_from: str = "fetched_at",
                   by_site: bool = False) -> None:
    """Write ``columns`` of ``df`` as headered CSV, one ``snapshot=<yyyyMMddHHmmss>`` folder
    per poll stamp, appending: folders of earlier polls are left as they are. Envelope
    columns other than the stamp stay out of the file bodies. With ``by_site`` these folders lie
    in one named ``site=<lat>_<lon>``. Empty text lands as NULL.

    The folders are many and small, so making them takes the time, not the bytes: they are dealt out to several tasks
    a core, whatever their size."""
    folders = {"site": F.concat_ws("_", "lat", "lon")} if by_site else {}
    folders["snapshot"] = snapshot_stamp(stamp_from)
    tasks = 4 * df.sparkSession.sparkContext.defaultParallelism
    out = df.select(*columns, *[value.alias(name) for name, value in folders.items()]).repartition(tasks, *folders)
    out.write.mode("append").options(**CSV_OPTIONS, **WITHOUT_CHECKSUM_FILES).option("emptyValue", "").partitionBy(*folders).csv(path)


def read_landed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read landed CSV files with a declared schema (no inference pass), plus ``snapshot``
    taken from each file's folder name."""
    df = spark.read.options(**CSV_OPTIONS).option("recursiveFileLookup", "true").schema(schema).csv(path)
    return df.withColumn("snapshot", folder_stamp(F.col("_metadata.file_path")))


def scan_csv(spark: SparkSession, glob: str, schema: T.StructType) -> DataFrame:
    """Batch read of many headered CSV files (a glob, any depth) as one table, with a
    declared schema; folder names are not turned into columns."""
    return spark.read.options(**CSV_OPTIONS).option("recursiveFileLookup", "true").schema(schema).csv(glob)


def scan_flights(spark: SparkSession, glob: str) -> DataFrame:
    """Landed flight files (31 feed columns, headered) as one table, with ``fetched_at`` taken
    from the poll stamp in each file's folder or name and ``source_file`` its path."""
    return _with_envelope(scan_csv(spark, glob, FLIGHT_FEED_SCHEMA))


def scan_forecasts(spark: SparkSession, glob: str) -> DataFrame:
    """Landed forecast files (21 feed columns, headered) as one table, with ``fetched_at``
    from the poll stamp and ``source_file``."""
    return _with_envelope(scan_csv(spark, glob, FORECAST_FEED_SCHEMA))


def _with_envelope(df: DataFrame) -> DataFrame:
    path = F.col("_metadata.file_path")
    return df.withColumn("fetched_at", snapshot_time(path)).withColumn("source_file", path)


#: Column of streams over landed files: the file that a row comes from.
LANDED_FILE = "landed_file"


def stream_csv(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of files landing under ``path`` (any depth), declared schema, with each row's file."""
    r = spark.readStream.options(**CSV_OPTIONS).option("recursiveFileLookup", "true").schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.csv(path).withColumn(LANDED_FILE, F.col("_metadata.file_path"))


def stream_flights(spark: SparkSession, path: str) -> DataFrame:
    """Streaming read of flight files as the collectors land them, with ``fetched_at`` and
    ``source_file`` taken from each file's path."""
    return _with_envelope(stream_csv(spark, path, FLIGHT_FEED_SCHEMA))


def stream_forecasts(spark: SparkSession, path: str) -> DataFrame:
    """Streaming read of landed forecast files. Besides ``fetched_at`` and ``source_file``, the
    path gives ``lat`` and ``lon``, from a folder named ``<lat>_<lon>`` or ``site=<lat>_<lon>``;
    without one they are NULL."""
    site = r"/(?:site=)?(-?[0-9.]+(?:E-?[0-9]+)?)_(-?[0-9.]+(?:E-?[0-9]+)?)/"
    rows = _with_envelope(stream_csv(spark, path, FORECAST_FEED_SCHEMA))
    at = [F.regexp_extract("source_file", site, i).try_cast("double").alias(c) for i, c in ((1, "lat"), (2, "lon"))]
    return rows.select("*", *at)


def landed_files(spark: SparkSession, landing: str) -> DataFrame:
    """Addresses (``path``) of the files under ``landing`` at any depth, listed by Spark without reading them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing)
    return files.select(F.col("_metadata.file_path").alias("path"))


def archive_files(spark: SparkSession, landing: str, archive: str, consumed: DataFrame) -> None:
    """Move those files of ``landing`` that ``consumed`` (column ``path``) lists to the same place under
    ``archive``. A file whose place there is taken stays where it is.

    A file system renames one file at a time, so many renames are under way at once."""
    path, uri = spark._jvm.org.apache.hadoop.fs.Path, spark._jvm.java.net.URI
    fs = path(landing).getFileSystem(spark._jsc.hadoopConfiguration())
    if not has_data(spark, landing):
        return
    plain = F.regexp_replace("path", "^file:/+", "file:/").alias("path")
    done = landed_files(spark, landing).select(plain).join(consumed.select(plain), "path", "left_semi")
    source, target = (re.sub("^file:/+", "file:/", fs.makeQualified(path(folder)).toUri().toString()).rstrip("/") for folder in (landing, archive))
    places = [address[len(source):] for (address,) in done.collect()]

    def make(folder: str) -> None:
        fs.mkdirs(path(uri(target + folder)))

    def move(place: str) -> None:
        fs.rename(path(uri(source + place)), path(uri(target + place)))

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(make, {place.rpartition("/")[0] for place in places}))
        list(pool.map(move, places))


def stream_parquet(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    r = spark.readStream.option("recursiveFileLookup", "true").schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(path)


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether anything but markers and temporary files lies under ``path``."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and any(not f.getPath().getName().startswith(("_", ".")) for f in fs.listStatus(p))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it doesn't exist."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in fs.listStatus(p) if f.isDirectory()) if fs.exists(p) else []


def append_table(df: DataFrame, target: str, format: str = "parquet", **options) -> None:
    """Append a result to a warehouse table (any DataFrameWriter format)."""
    df.write.format(format).options(**options).mode("append").save(target)


def write_sides(df: DataFrame, target: str) -> None:
    """Write rows that carry a ``reason`` to the new table ``target`` in one pass: those without one
    under ``set_aside=false``, the others under ``set_aside=true``."""
    df.withColumn("set_aside", F.col("reason").isNotNull()).write.partitionBy("set_aside").parquet(target)


def read_side(spark: SparkSession, target: str, schema: T.StructType, set_aside: bool) -> DataFrame:
    """One side of a table written by :func:`write_sides`; ``schema`` is that of the written rows."""
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("set_aside", T.BooleanType())])).parquet(target)
    rows = rows.filter(F.col("set_aside") == F.lit(set_aside)).drop("set_aside")
    return rows if set_aside else rows.drop("reason")


def overwrite_partitions(df: DataFrame, target: str, partition_by: Sequence[str], observe: Sequence = ()) -> None:
    """Replace exactly the partitions present in ``df``; other partitions are untouched. Rows are
    gathered by partition first, so each gets a few files, and a large one is still split.

    observe: an observation and its aggregates, taken of the rows as they are written. (Taken before they are
    gathered, it would have no result without rows, as adaptive execution then drops that part of the plan.)"""
    rows = df.hint("rebalance", *map(F.col, partition_by))
    rows = rows.observe(*observe) if observe else rows
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(target)


def clear_partitions(spark: SparkSession, target: str, schema: T.StructType, partition: str, values: list) -> None:
    """Replace partitions ``values`` of the Parquet table at ``target`` (partitioned by the
    date column ``partition``) with no rows. Spark's own static partition overwrite does the
    work, through a temporary external table over ``target``; dropping that table leaves the
    data in place."""
    values = [v for v in values if v is not None]
    if not values:
        return
    name = f"flightwx_partitions_{uuid.uuid4().hex[:12]}"
    data_cols = [f for f in schema.fields if f.name != partition]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols)
    ptype = schema[partition].dataType.simpleString()
    empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
    location = target.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({ddl}, `{partition}` {ptype}) USING parquet "
              f"PARTITIONED BY (`{partition}`) LOCATION '{location}'")
    try:
        spark.sql(f"MSCK REPAIR TABLE {name}")
        for v in values:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{partition}` = DATE'{v.isoformat()}') "
                      f"SELECT {empty} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def replace_partitions(df: DataFrame, target: str, partition: str, start, end) -> None:
    """Make the date partitions ``start``..``end`` of ``target`` hold exactly the rows of
    ``df`` (which lie in that range): partitions present in ``df`` are overwritten, and
    partitions in the range that ``df`` leaves empty are emptied. Other partitions are left
    as they are, so rerunning gives the same table."""
    spark = df.sparkSession
    in_range = F.col(partition).between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    before = []
    if has_data(spark, target):
        before = [r[0] for r in spark.read.parquet(target).filter(in_range).select(partition).distinct().collect()]
    overwrite_partitions(df, target, [partition])
    now = {r[0] for r in df.select(partition).distinct().collect()}
    clear_partitions(spark, target, df.schema, partition, [d for d in before if d not in now])


def overwrite_table(df: DataFrame, target: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the whole table."""
    if partition_by:
        df = df.hint("rebalance", *map(F.col, partition_by))
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(target)

