"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightwx.sources.tables import fresh_dir, prepare_session, read_table

#: A word: a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"

#: Lower-cases A-Z and leaves every other byte alone.
ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


#: Bytes of text that a Python worker gets at once, about.
BATCH = 8 << 20


def small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, with the session set to send texts to Python in batches of ``BATCH`` bytes or one
    row. Spark's own limit is much higher, and each running task holds a batch several times over."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH))
    return docs


def documents(spark: SparkSession, root: str) -> DataFrame:
    return small_batches(read_table(prepare_session(spark), root, "documents"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back. This cuts lineage in a
    way that survives lost executors, and gives the planner the table's true size."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_total(df: DataFrame, by: str, amount: Column, name: str) -> DataFrame:
    """Adds the sum of ``amount`` over all rows up to this one in the order of ``by``, rows equal
    to it included, nulls last. Rows are split by range, so no task sorts them all; only one sum
    for each range goes through the driver."""
    order = F.col(by).asc_nulls_last()
    split = stored(df.withColumn(name, amount.cast("long")).repartitionByRange(order).withColumn("part_", F.spark_partition_id()), name)
    before, total = [F.lit(-1), F.lit(0).cast("long")], 0
    for part, n in sorted(map(tuple, split.groupBy("part_").agg(F.sum(name)).collect())):
        before += [F.lit(part), F.lit(total).cast("long")]
        total += n or 0
    own = F.sum(name).over(Window.partitionBy("part_").orderBy(order))
    return split.withColumn(name, own + F.create_map(*before)[F.col("part_")]).drop("part_")


def spare_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` doesn't have yet."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def text_key(text: Column) -> Column:
    """128 bits that stand for a text, so that equal texts can be handled once."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """A 64-bit hash for each run of ``k`` word hashes."""
    n = len(words) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, k, np.uint64)
    for i in range(k):
        total *= np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
        total += words[i:i + n]
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    total ^= total >> np.uint64(32)
    return total


def release() -> None:
    """Gives memory that Arrow and the C library keep for reuse back to the system: Python workers live
    on after a task, several for each core."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def releasing(fn: Callable[[pa.Table], pa.Table]) -> Callable[[pa.Table], pa.Table]:
    """``fn``, with ``release`` after each call, when its arrays are gone."""
    @wraps(fn)
    def released_after(table: pa.Table) -> pa.Table:
        try:
            return fn(table)
        finally:
            release()

    return released_after


def released(batches: Iterator) -> Iterator:
    """The same batches, with ``release`` after the last."""
    yield from batches
    release()


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = BATCH) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``size`` bytes of ``column``, or one row."""
    for batch in released(batches):
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(batch):
            end = max(start + 1, int(np.searchsorted(ends, size + (ends[start - 1] if start else 0), side="right")))
            yield batch.slice(start, end - start)
            start = end


def lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """An Arrow list column from one NumPy array per row."""
    ends = np.cumsum([0, *map(len, values)])
    flat = np.concatenate(values) if values else np.empty(0)
    return pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(flat, kind)).cast(pa.list_(kind))


def components(links: DataFrame) -> DataFrame:
    """Each ``node`` of the pairs (``a``, ``b``) with the smallest node it is connected to, as
    ``component``. Works by alternating large and small stars (Kiveris et al., "Connected components in
    MapReduce and beyond", 2014): every node is tied to the smallest one it knows, until nothing changes."""
    before = None
    pairs = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    while True:
        pairs = stored(pairs, "links")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = pairs.union(pairs.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = stored(large, "links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        pairs = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").union(least).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(pairs.select("v", "v").distinct())
