"""Removing byte strings that an earlier document has too.

Equal strings of SPAN bytes hold the same anchor, a short string chosen by its hash alone. Anchors
that several texts share lead to the places where texts may repeat each other. The surroundings of
these places are lined up on their anchors and sorted column by column from the right, one symbol of
each string a round, carrying along how long neighbours in the order agree: the construction of a
suffix order and its common prefixes for many texts at once. Strings that agree on SPAN bytes then
stand next to each other.

An anchor in very many different surroundings, such as a long line of dashes, is too much to sort at
once. Its strings are compared by their hashes instead."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from flightwx.llm.common import documents, slices, stored
from flightwx.llm.fragments import shared_members

#: Bytes of a repeated string and of an anchor.
SPAN, ANCHOR = 50, 24
#: Places at which a string with a given anchor can start, and width of an anchor's surroundings.
STARTS = SPAN - ANCHOR + 1
WIDTH = SPAN + STARTS - 1
#: Strings that are sorted together, about.
BLOCK = 300_000
#: One of so many texts is looked at for anchors with more surroundings than that.
SAMPLE = 16
#: Stands before and after a text; no UTF-8 text holds it.
OUTSIDE = 255
#: Bytes of a text that are looked at together. Each may hold an anchor, as in a line of dashes.
SLICE = 1 << 18


def _sliding(x: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    n, have = len(x) - width + 1, 1
    while have * 2 <= width:
        x, have = pick(x[:-have], x[have:]), have * 2
    return pick(x[:n], x[width - have:width - have + n])


def sliced_anchors(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The anchors of a text slice by slice. Slices overlap, so that each string of SPAN bytes is whole in one."""
    for start in range(0, max(len(data) - SPAN + 1, 1), SLICE):
        at, h = anchors(data[start:start + SLICE + SPAN - 1])
        yield at + start, h


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of a text: in each run of STARTS strings of ANCHOR bytes,
    those with the smallest hash."""
    if len(data) < SPAN:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    h, factor, parts = data.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15, {}
    for size in (1, 2, 4, 8):  # hashes of 2, 4, 8 and 16 bytes, by doubling
        parts[size] = h, factor
        h, factor = h[:-size] * np.uint64(factor) + h[size:], factor * factor % 2**64
    h = h[:-8] * np.uint64(parts[8][1]) + parts[8][0][16:]
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    order = (h >> np.uint64(32)).astype(np.uint32)
    least = _sliding(order, STARTS, np.minimum)
    edge = np.zeros(STARTS - 1, np.uint32)
    at = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), STARTS, np.maximum) == order)
    return at, h[at]


def anchor_sets(batch: pa.RecordBatch) -> dict[int, np.ndarray]:
    found = ([np.unique(h) for _, h in sliced_anchors(np.frombuffer(text.as_buffer(), np.uint8))] for text in batch.column("text"))
    return {key: np.unique(np.concatenate(own)) if len(own) > 1 else own[0] for key, own in zip(batch.column("key").to_pylist(), found, strict=True)}


def surroundings(text: pa.Scalar, shared: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Of the anchors in ``shared``, slice by slice: their places, their hashes, what stands around them (WIDTH
    bytes each), and a hash of that."""
    data = np.frombuffer(text.as_buffer(), np.uint8)
    edge = np.full(STARTS - 1, OUTSIDE, np.uint8)
    windows = np.lib.stride_tricks.sliding_window_view(np.concatenate([edge, data, edge]), WIDTH) if len(data) >= SPAN else np.empty((0, WIDTH), np.uint8)
    for at, h in sliced_anchors(data):
        # As in the fragments, which know an anchor by fewer bits; one more candidate does no harm.
        keep = np.isin((h & np.uint64(2**40 - 1)).astype(np.int64), shared & (2**40 - 1))
        at, h = at[keep], h[keep]
        words = np.zeros((len(at), -(-WIDTH // 8) * 8), np.uint8)
        words[:, :WIDTH] = windows[at]
        key = np.zeros(len(at), np.uint64)
        for column in words.view(np.uint64).T:
            key = (key ^ column) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        yield at, h, words[:, :WIDTH], key.view(np.int64)


@F.arrow_udf(StructType([StructField("at", ArrayType(IntegerType())), StructField("around", ArrayType(LongType()))]))
def places(texts: pa.Array, shared: pa.Array) -> pa.Array:
    found = []
    for text, members in zip(texts, shared, strict=True):
        own = [(at.astype(np.int32), key) for at, _, _, key in surroundings(text, members.values.to_numpy())]
        found.append({"at": np.concatenate([at for at, _ in own]), "around": np.concatenate([key for _, key in own])})
    kind = pa.struct([("at", pa.list_(pa.int32())), ("around", pa.list_(pa.int64()))])
    return pa.array(found, kind)


def _firsts(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """The row with the smallest document of each key, by key."""
    order = np.lexsort((docs, keys))
    return order[np.concatenate([[True], keys[order][1:] != keys[order][:-1]])] if len(order) else order


def _different(batches: Iterator[pa.RecordBatch], wanted) -> Iterator[tuple[np.ndarray, ...]]:
    """Each batch's different surroundings of the anchors that ``wanted`` picks: anchors, surroundings,
    their keys, and their first and last documents."""
    for batch in slices(batches, "text", 3 << 20):
        found = []
        for doc, text, members in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("members"), strict=True):
            for _, h, around, key in surroundings(text, members.values.to_numpy()):
                own = np.unique(key, return_index=True)[1]
                found.append((h[own], around[own], key[own], np.full(len(own), doc)))
        if not sum(len(x[0]) for x in found):
            continue
        h, around, keys, docs = (np.concatenate([x[i] for x in found]) for i in range(4))
        first, last = _firsts(keys, docs), _firsts(keys, -docs)
        own = wanted(h[first])
        if own.any():
            first, last = first[own], last[own]
            yield h[first], around[first], keys[first], docs[first], docs[last]


def _deal(blocks: int, crowded: np.ndarray):
    """Different surroundings with their first and last document, packed by block. Equal anchors go to
    the same block, those in ``crowded`` to none."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for h, around, keys, first, last in _different(batches, lambda h: ~np.isin(h, crowded)):
            block = (h % np.uint64(blocks)).astype(np.int32)
            rows = []
            for b in np.unique(block):
                own = block == b
                rows.append((int(b), pa.compress(around[own].tobytes(), "zstd", asbytes=True), int(own.sum()) * WIDTH, keys[own].tobytes(), first[own].tobytes(), last[own].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if i in (0, 2) else pa.binary()) for i, c in enumerate(zip(*rows, strict=True))],
                                             ["block", "around", "size", "keys", "first", "last"])

    return deal


def _each(texts: DataFrame, crowded: np.ndarray | None = None) -> DataFrame:
    """Different surroundings in a row each, of all anchors or those in ``crowded``. The same may come
    from several batches."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for h, around, keys, first, last in _different(batches, lambda h: np.ones(len(h), bool) if crowded is None else np.isin(h, crowded)):
            rows = pa.FixedSizeBinaryArray.from_buffers(pa.binary(WIDTH), len(h), [None, pa.py_buffer(around.tobytes())]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(h.view(np.int64)), pa.array(keys), rows, pa.array(first), pa.array(last)], ["anchor", "around", "bytes", "first", "last"])

    return texts.select("doc_id", "text", "members").mapInArrow(each, "anchor long, around long, bytes binary, first long, last long")


def crowded_anchors(texts: DataFrame) -> np.ndarray:
    """Anchors with more different surroundings than BLOCK, going by a sample of the texts."""
    seen = _each(texts.where(F.col("key") % SAMPLE == 0)).groupBy("anchor").agg(F.countDistinct("around").alias("n"))
    return np.array([r["anchor"] for r in seen.where(F.col("n") > BLOCK / SAMPLE).collect()], np.int64).view(np.uint64)


def _earlier_by_hash(texts: DataFrame, crowded: np.ndarray) -> DataFrame:
    """What ``_earlier`` gives, for the anchors in ``crowded``: the first document of each string is
    found by the string's hash, so no task needs all surroundings of an anchor."""
    around = stored(_each(texts, crowded).groupBy("around", "bytes").agg(F.min("first").alias("first"), F.max("last").alias("last")), "surroundings")
    hashes = F.array(*[F.xxhash64(F.substring("bytes", i + 1, SPAN)) for i in range(STARTS)])
    strings = around.select("around", "first", F.posexplode(hashes).alias("start", "string"))
    least = stored(strings.groupBy("string").agg(F.min("first").alias("least"), F.max("first").alias("most")).where("least < most").drop("most"), "strings")
    hits = strings.join(least, "string").where("least < first").groupBy("around").agg(F.sum(F.expr("shiftleft(1, start)")).cast("int").alias("bits"))
    return around.join(hits, "around", "left").where("bits is not null or last > first").select("around", "first", F.coalesce("bits", F.lit(0)).alias("bits"))


def sorted_columns(text: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each column from the last to the first: the order of the rows of ``text`` from that column
    on, and how many bytes each agrees with the one before it. text: a row for each column."""
    order, agree = np.arange(text.shape[1]), np.zeros(text.shape[1] + 1, np.uint8)
    for column in range(len(text) - 1, -1, -1):
        symbols = text[column][order]
        new = np.argsort(symbols, kind="stable")
        ends = np.cumsum(np.bincount(symbols, minlength=256))
        longer = np.zeros_like(agree)
        for a, b in zip([0, *ends[:-1]], ends, strict=True):
            if b - a > 1:  # rows with the same symbol agree on it and on what all between them agreed on
                rows = new[a:b][::-1] + 1
                edges = np.empty(2 * (b - a - 1), np.int64)
                edges[0::2], edges[1::2] = rows[1:], rows[:-1]
                longer[a + 1:b] = np.minimum.reduceat(agree, edges)[0::2][::-1] + 1
        order, agree = order[new], longer
        yield column, order, agree[:-1]


def _earlier(table: pa.Table) -> pa.Table:
    """For each of a block's surroundings that repeats: its first document, and as bits the places
    where a string starts that an even earlier document has."""
    def column(name: str, kind) -> np.ndarray:
        return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)

    keys, first, last = column("keys", np.int64), column("first", np.int64), column("last", np.int64)
    around = b"".join(pa.decompress(x, n, "zstd", asbytes=True) for x, n in zip(table.column("around").to_pylist(), table.column("size").to_pylist(), strict=True))
    own = _firsts(keys, first)
    latest = last[_firsts(keys, -last)]
    keys, first, text = keys[own], first[own], np.ascontiguousarray(np.frombuffer(around, np.uint8).reshape(-1, WIDTH)[own].T)
    before, after = (text[:STARTS - 1] == OUTSIDE).sum(0), (text[SPAN:] == OUTSIDE).sum(0)
    bits = np.zeros(len(keys), np.int32)
    for start, order, agree in sorted_columns(text):
        if start < STARTS:
            heads = np.flatnonzero(agree < SPAN)
            least = np.repeat(np.minimum.reduceat(first[order], heads), np.diff(np.append(heads, len(order))))
            hit = order[least < first[order]]
            bits[hit[(start >= before[hit]) & (start <= STARTS - 1 - after[hit])]] |= 1 << start
    keep = (bits != 0) | (latest > first)
    return pa.table({"around": keys[keep], "first": first[keep], "bits": bits[keep]})


@F.arrow_udf(StructType([StructField("n_removed", LongType()), StructField("n_spans", LongType()), StructField("kept_sha256", StringType()), StructField("kept", StringType())]))
def without(texts: pa.Array, docs: pa.Array, found: pa.Array) -> pa.Array:
    """Texts without their repeats. found: places of anchors, with the first document that has the same
    surroundings, and the starts in them that are repeats even there. ``kept`` leaves out bytes of
    characters that are cut through."""
    out = []
    for text, doc, spans in zip(texts, docs.to_pylist(), found, strict=True):
        data = np.frombuffer(text.as_py().encode(), np.uint8)
        at, first, bits = (spans.values.field(i).to_numpy() for i in range(3))
        bits = np.where(first < doc, 2**STARTS - 1, bits)
        row, start = np.nonzero(bits[:, None] >> np.arange(STARTS) & 1)
        starts = at[row] - (STARTS - 1) + start
        starts = np.unique(starts[(starts >= 0) & (starts <= len(data) - SPAN)])
        edge = np.zeros(len(data) + 1, np.int64)
        edge[starts] += 1
        np.subtract.at(edge, starts + SPAN, 1)
        gone = np.cumsum(edge)[:-1] > 0
        rest = data[~gone].tobytes()
        out.append({"n_removed": int(gone.sum()), "n_spans": int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()) if len(gone) else 0,
                    "kept_sha256": hashlib.sha256(rest).hexdigest(), "kept": rest.decode(errors="ignore")})
    return pa.array(out, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.string())]))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``,
    ``kept_sha256`` and ``kept``, the text that stays.

    Removed is each byte of a string of SPAN bytes that also starts in a document with a smaller id, by
    the texts as given. Null texts are empty; rows without an id are left alone and don't count for others.
    Repeated rows and ids stay, each with its own result; none of them is earlier than the other."""
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .select("doc_id", "text", F.xxhash64("text").alias("key"), F.xxhash64(F.lit(1), "text").alias("check"), F.octet_length("text").cast("long").alias("n_bytes"), F.sha2(F.col("text").cast("binary"), 256).alias("sha256")))
    long = rows.where((F.col("n_bytes") >= SPAN) & F.col("doc_id").isNotNull())
    total = long.agg(F.sum("n_bytes")).first()[0] or 0
    firsts = long.groupBy("key", "check").agg(F.min("doc_id").alias("first"))
    shared = shared_members(long.select("key", "text"), anchor_sets, 2 * total // STARTS)
    # One document for each different text; its copies are removed whole.
    texts = stored(long.join(firsts.join(shared, F.col("set") == F.col("key")), ["key", "check"]).where(F.col("doc_id") <= F.col("first"))
                   .select("key", "check", "doc_id", "text", "members").dropDuplicates(["key", "check"]).withColumn("row", F.monotonically_increasing_id()), "repeats")
    blocks = max(1, -(-(texts.agg(F.sum(F.size("members"))).first()[0] or 0) // BLOCK))
    crowded = crowded_anchors(texts)
    earlier = texts.select("doc_id", "text", "members").mapInArrow(_deal(blocks, crowded), "block int, around binary, size int, keys binary, first binary, last binary").groupBy("block").applyInArrow(
        _earlier, "around long, first long, bits int")
    if len(crowded):
        earlier = earlier.union(_earlier_by_hash(texts, crowded))
    spots = texts.select("row", F.inline(F.arrays_zip(*[places("text", "members")[c].alias(c) for c in ("at", "around")])))
    found = spots.join(earlier, "around").groupBy("row").agg(F.collect_list(F.struct("at", "first", "bits")).alias("found"))
    cleaned = texts.join(found, "row").select("key", "check", without("text", "doc_id", "found").alias("own"))
    result = rows.join(firsts, ["key", "check"], "left").join(cleaned, ["key", "check"], "left")
    copy, own, empty = F.col("doc_id") > F.col("first"), F.col("own"), F.sha2(F.lit("").cast("binary"), 256)
    n = F.col("n_bytes")
    pick = lambda whole, part, none: F.when(copy, whole).otherwise(F.coalesce(part, none))
    return result.select("doc_id", n, pick(n, own["n_removed"], F.lit(0)).alias("n_removed"), pick(F.lit(1), own["n_spans"], F.lit(0)).cast("long").alias("n_spans"),
                         pick(empty, own["kept_sha256"], F.col("sha256")).alias("kept_sha256"), pick(F.lit(""), own["kept"], F.col("text")).alias("kept"))


def document_repeats(spark, root):
    """Per document: its bytes, those removed as repeats, in how many runs, and a digest of the rest."""
    return remove_repeats(documents(spark, root)).drop("kept")
