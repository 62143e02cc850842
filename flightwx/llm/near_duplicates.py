"""Joining documents whose sets of word shingles are similar, by vertical partitioning.

The global order of all shingles is cut into fragments. In each fragment every document has a
short piece of its set, and the pieces are compared on their own; what they have in common is then
summed over the fragments. A first pass counts what a document shares with any other, which rules
most documents out; a second counts what the pairs that remain share with each other."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from flightwx.llm.common import ASCII_LOWER, components, documents, gram_hashes, released, releasing, running_total, small_batches, spare_name, stored, word_hashes
from flightwx.llm.fragments import LOW, shared_members

#: Words of a shingle, and similarity from which documents are linked, in hundredths.
WORDS, ALIKE = 5, 75
#: Shingles of a fragment, about, and parts of the shingles' order in which two sets are compared.
FRAGMENT, PARTS = 3_000_000, 8
#: Sets of a block, when blocks are compared with each other.
BLOCK = 256


def shingles(text: str | None) -> np.ndarray:
    """Hashes of the distinct shingles, sorted. A text with fewer words has one, of all its words."""
    words = word_hashes((text or "").encode().translate(ASCII_LOWER).split())
    return np.unique(gram_hashes(words, min(WORDS, len(words)))) if len(words) else words


@F.arrow_udf(StructType([StructField("n", LongType()), StructField("set", LongType())]))
def set_keys(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The number of shingles and a hash of the set, which stands for all documents that have it."""
    for batch in released(texts):
        sets = [shingles(x.as_py()) for x in batch]
        yield pa.StructArray.from_arrays([pa.array([len(s) for s in sets], pa.int64()), pa.array([set_key(s) for s in sets], pa.int64())], ["n", "set"])


def set_key(s: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(s.tobytes()) - 2**63


def shingle_sets(batch: pa.RecordBatch) -> dict[int, np.ndarray]:
    return {set_key(s): s for s in (shingles(x.as_py()) for x in batch.column("text"))}


def least_common(n: Column) -> Column:
    """Shingles that a set of ``n`` must share with one it is linked to."""
    return F.ceil(n * ALIKE / 100)


def profiles(docs: DataFrame, total: int) -> DataFrame:
    """Sets that share enough with others to be linked at all: ``set``, ``n`` and ``members``, the
    shared shingles with the rarest first. total: shingles of all documents."""
    return stored(shared_members(docs.select("text"), shingle_sets, total, ALIKE, FRAGMENT), "shared-shingles")


def linked(n: Column, m: Column, common: Column) -> Column:
    return 100 * common >= ALIKE * (n + m - common)


def close_in_size(n: Column, m: Column) -> Column:
    return 100 * F.least(n, m) >= ALIKE * F.greatest(n, m)


@releasing
def _compare(table: pa.Table) -> pa.Table:
    """Links between the sets of two blocks, as few as keep what is linked together. What two
    sets have in common is added up over slices of the shingles."""
    sets, n, group = (table.column(c).to_numpy() for c in ("set", "n", "group"))
    sets, rows = np.unique(sets, return_index=True)
    n, group = n[rows], group[rows]
    lists = [table.column("members")[int(i)].values.to_numpy() for i in rows]
    grams, held = np.unique(np.concatenate(lists), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in lists])
    order = np.argsort(held, kind="stable")
    held, owner = held[order], owner[order]
    repeated = np.bincount(held)[held] > 1
    held, owner = np.unique(held[repeated], return_inverse=True)[1], owner[repeated]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for a in range(0, int(held.max(initial=-1)) + 1, 4096):
        i, j = np.searchsorted(held, (a, a + 4096))
        piece = np.zeros((len(sets), 4096), np.float32)
        piece[owner[i:j], held[i:j] - a] = 1
        common += piece @ piece.T
    near = (100.0 * common >= ALIKE * (n[:, None] + n - common)) & (group[:, None] != group)
    out, left = [], np.ones(len(sets), bool)
    for i in np.flatnonzero(near.any(1)):
        if left[i]:
            reached, new = np.zeros(len(sets), bool), np.arange(len(sets)) == i
            while new.any():
                reached |= new
                new = near[new].any(0) & ~reached
            left &= ~reached
            out += [(sets[i], x) for x in sets[reached] if x != sets[i]]
    return pa.table({"a": pa.array([a for a, _ in out], pa.int64()), "b": pa.array([b for _, b in out], pa.int64())})


def similar_sets(sets: DataFrame) -> DataFrame:
    """The links' components among ``sets`` (see ``profiles``): ``node`` and ``component``.

    Two linked sets must share one of their rarest shingles: as many as a set can do without, and
    one more. First each set is compared with one other, the set with the fewest shingles of its own
    among those it shares such a shingle with: in a group of changed copies mostly the original, so
    large groups are joined by as many comparisons as they have members. Whatever could still link two
    different components is then compared in blocks, which covers every remaining pair."""
    n = F.col("n")
    rare = stored(sets.select("set", "n", (n - F.size("members")).alias("own"), F.explode(F.slice("members", F.lit(1), (F.size("members") - least_common(n) + 1).cast("int"))).alias("gram")), "rare-shingles")
    first = rare.groupBy("gram").agg(F.min(F.struct("own", "set", "n")).alias("with"), F.count("*").alias("sets")).where("sets > 1")
    stars = (rare.join(first, "gram").where((F.col("with.set") != F.col("set")) & close_in_size(n, F.col("with.n")))
             .groupBy("set", "n").agg(F.min("with").alias("with")).select("set", "n", F.col("with.set").alias("other"), F.col("with.n").alias("m")))
    pieces = sets.select("set", F.explode("members").alias("gram")).groupBy("set", (F.shiftright("gram", LOW) % PARTS).alias("fragment")).agg(F.collect_list("gram").alias("members"))
    partial = (stars.join(pieces, "set").join(pieces.select(F.col("set").alias("other"), "fragment", F.col("members").alias("others")), ["other", "fragment"])
               .select("set", "n", "other", "m", F.size(F.array_intersect("members", "others")).alias("common")))
    links = stored(partial.groupBy("set", "n", "other", "m").agg(F.sum("common").alias("common")).where(linked(n, F.col("m"), F.col("common")))
                   .select(F.col("set").alias("a"), F.col("other").alias("b")), "similar")
    groups = components(links)

    grouped = stored(rare.join(groups.withColumnRenamed("node", "set"), "set", "left").withColumn("group", F.coalesce("component", "set")).drop("component"), "rare-shingles")
    several = grouped.groupBy("gram").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.min_by("set", F.struct("own", "set")).alias("near")).where("low <> high")
    mixed = stored(grouped.join(several.select("gram", "near"), "gram").select("gram", "set", "n", "group", "near"), "rare-shingles")
    # Blocks hold sets that share shingles, so that few pairs of blocks have anything to compare.
    order = mixed.groupBy("set", "n", "group").agg(F.min("near").alias("near")).withColumn("by", F.struct("near", "group", "n", "set"))
    blocks = stored(running_total(order, "by", F.lit(1), "place").select("set", "n", "group", F.floor((F.col("place") - 1) / BLOCK).alias("block")), "blocks")
    held = stored(mixed.select("gram", "set").join(blocks, "set"), "blocks")
    other = held.groupBy("gram", F.col("block").alias("block2")).agg(
        F.min("group").alias("low"), F.max("group").alias("high"), F.min("n").alias("least"), F.max("n").alias("most"))
    # Of each pair of blocks, the sets that share a rare shingle with a set of another component there.
    asked = (held.join(other, "gram").where((F.col("low") != F.col("group")) | (F.col("high") != F.col("group")))
             .where((100 * F.col("most") >= ALIKE * n) & (100 * n >= ALIKE * F.col("least")))
             .select("set", "n", "group", F.least("block", "block2").alias("one"), F.greatest("block", "block2").alias("two")).distinct())
    more = asked.join(sets.select("set", "members"), "set").groupBy("one", "two").applyInArrow(_compare, "a long, b long")
    return components(links.union(more))


def similarity_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set`` and ``component_id`` of each row of ``docs`` (``doc_id``, ``text``):
    the smallest id among all documents reached over links. Two documents are linked when their sets of
    shingles have a similarity of ALIKE hundredths or more.

    A null text or one without words has no shingles and is linked with nothing; its component is its own
    id. Repeated rows and ids stay, and equal sets are always linked. Shingles are compared by hash: two
    different ones are taken for equal in one of about 10**13 cases."""
    ids = stored(small_batches(docs).select("doc_id", set_keys("text").alias("k")).select("doc_id", F.col("k.n").alias("n_shingles"), "k.set"), "sets")
    groups = similar_sets(profiles(docs, ids.agg(F.sum("n_shingles")).first()[0] or 0))
    rows = ids.join(groups.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    rows = stored(rows, "sets")
    firsts = rows.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    alone = rows.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    return rows.where("n_shingles > 0").join(firsts, "component").unionByName(alone).select("doc_id", "n_shingles", "component_id", "set")


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component the document with the smallest
    id stays, once. Documents without words stay, but for repeated rows. If ids repeat, the set of
    shingles tells the documents apart; documents without an id stay only if nothing with an id is like them."""
    keep = (similarity_groups(docs.select("doc_id", "text")).withColumn("alone", F.when(F.col("n_shingles") == 0, F.col("doc_id")))
            .groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("set")).alias("other"), "alone")
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "set")).alias("k")).select("k.doc_id", "k.set").distinct())
    k = spare_name(docs, "keep_")
    # One key for join and repeated rows, so that texts are shuffled once. Nulls within a struct are equal.
    marked = docs.withColumn(k, F.struct("doc_id", set_keys("text")["set"].alias("set")))
    return marked.join(keep.select(F.struct("doc_id", "set").alias(k)), k, "left_semi").dropDuplicates([k]).select(*[F.col(f"`{c}`") for c in docs.columns])


def near_duplicate_groups(spark, root):
    """Per document: the size of its set of shingles and the smallest id in its group of similar documents."""
    return similarity_groups(documents(spark, root)).select("doc_id", "n_shingles", "component_id")
