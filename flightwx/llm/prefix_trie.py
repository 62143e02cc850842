"""The trie of conversation beginnings, for finding prompts that many conversations share.

Conversations are sorted by their turns and cut into shards. A shard keeps vertical bitmaps: for each position
and turn the set of conversations that have this turn there. Going down from the root, a node's set is
intersected with those of the next position, which gives its children; set sizes and the conversations
that end at a node come from the same bits. Shards that share a beginning are summed by a hash of it.

What lies below a node is summed without climbing the trie: each node belongs to its smallest conversation, and
each conversation hands the sum over its nodes to all nodes on its way."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightwx.llm.common import WORD, released, small_batches, stored

#: Conversations in a shard, at most.
SHARD = 2048
#: Bytes of the hash that stands for a beginning.
KEY = 16
NODE = "key binary, depth int, parent binary, n_convs long, conv_id long, words long, path binary, ends array<long>"


def shard_nodes(ids: list[int], turns: list[list[tuple]]) -> Iterator[tuple]:
    """The nodes of a few conversations, given by id and turns (hash, hash, words). ids: ascending, so that a
    set's lowest bit is its smallest conversation."""
    postings: dict[tuple, int] = defaultdict(int)
    ended: dict[int, int] = defaultdict(int)
    for i, own in enumerate(turns):
        ended[len(own)] |= 1 << i
        for place, turn in enumerate(own):
            postings[place, turn] |= 1 << i
    path: list[bytes] = []
    waiting = [(0, (1 << len(ids)) - 1, bytes(KEY), 0)]
    while waiting:
        depth, members, key, words = waiting.pop()
        del path[depth:]
        path.append(key)
        ends = members & ended[depth]
        least, out = ids[(members & -members).bit_length() - 1], []
        rest = members ^ ends
        while ends:
            low = ends & -ends
            out.append(ids[low.bit_length() - 1])
            ends ^= low
        yield key, depth, path[depth - 1] if depth else None, members.bit_count(), least, words, b"".join(path) if out else None, out
        while rest:
            turn = turns[(rest & -rest).bit_length() - 1][depth]
            child = rest & postings[depth, turn]
            waiting.append((depth + 1, child, xxhash.xxh3_128_digest(key + turn[0].to_bytes(8, "little", signed=True) + turn[1].to_bytes(8, "little", signed=True)), turn[2]))
            rest ^= child


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in NODE.split(", ")]
    kinds = [pa.binary(), pa.int32(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
    for batch in released(batches):
        for start in range(0, len(batch), SHARD):
            part = batch.slice(start, SHARD)
            part = part.take(pa.compute.sort_indices(part.column("conv_id")))
            turns = part.column("turns")
            flat = turns.flatten()
            every = list(zip(*(flat.field(c).to_pylist() for c in ("a", "b", "words")), strict=True))
            ends = np.cumsum(pa.compute.list_value_length(turns).to_numpy()).tolist()
            nodes = list(shard_nodes(part.column("conv_id").to_pylist(), [every[i:j] for i, j in zip([0, *ends], ends, strict=False)]))
            for i in range(0, len(nodes), 4096):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*nodes[i:i + 4096], strict=True), kinds, strict=True)], names)


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's ids, joined by commas, from rows sorted by both; no list is held whole."""
    table = lambda key, digest: pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])
    key, digest = None, None
    for batch in released(batches):
        keys, ids = batch.column("key"), batch.column("conv_id")
        runs = pa.compute.run_end_encode(keys)
        start = 0
        for end, own in zip(runs.run_ends.to_pylist(), runs.values.to_pylist(), strict=True):
            line = ",".join(map(str, ids[start:end].to_pylist())).encode()
            if own == key:
                digest.update(b"," + line)
            else:
                if digest is not None:
                    yield table(key, digest)
                key, digest = own, hashlib.sha256(line)
            start = end
    if digest is not None:
        yield table(key, digest)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``),
    from the empty one at ``depth`` 0 on. conversations: ids (``conv_id``) of all, for those without turns.

    ``conv_id`` is the smallest conversation that begins so and stands for the node, ``parent_conv_id`` the same
    for the beginning one turn shorter. ``n_convs`` counts the conversations, ``n_children`` the different next turns,
    ``n_leaves`` the longest beginnings below (or the node itself). ``saved_tokens`` is what a cache of shared
    beginnings saves below and at the node: the words of each last turn, once for every conversation but the first.
    ``ends_sha256`` is a digest of the ids of conversations that end here.

    Turns are taken by ``turn``, nulls first; equal ones in any fixed order. Null roles and texts are empty, rows
    without ``conv_id`` are left out, repeated rows are turns of their own, other columns are ignored, and without any
    conversation there is no row. Turns are compared by 128-bit hashes."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    rows = small_batches(turns).select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    own = F.transform(F.sort_array(F.collect_list("t")), lambda t: F.struct(t["a"].alias("a"), t["b"].alias("b"), t["words"].alias("words")))
    paths = rows.where("conv_id is not null").groupBy("conv_id").agg(own.alias("turns"))
    # Neighbours in this order share beginnings, so shards have few nodes in common.
    local = stored(paths.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id").mapInArrow(_shards, NODE), "trie-shards")

    nodes = local.groupBy("key").agg(F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("words").alias("words"))
    children = nodes.groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    value = (F.col("n_convs") - 1) * F.col("words")
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    nodes = stored(nodes.join(children, "key", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long"))
                   .withColumn("value", value).withColumn("above", F.coalesce(F.sum("value").over(above), F.lit(0))), "trie")

    ends = local.where("path is not null").select("key", "path", F.explode("ends").alias("conv_id"))
    sums = nodes.groupBy("conv_id").agg(F.sum("value").alias("value"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    way = F.transform(F.sequence(F.lit(0), F.expr(f"octet_length(path) div {KEY} - 1").cast("int")), lambda i: F.substring("path", i * KEY + 1, F.lit(KEY)))
    below = ends.drop("key").join(sums, "conv_id").select(F.explode(way).alias("key"), "value", "leaves").groupBy("key").agg(F.sum("value").alias("below"), F.sum("leaves").alias("n_leaves"))
    digests = ends.select("key", "conv_id").repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(_end_digests, "key binary, ends_sha256 string")
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(below, "key").join(digests, "key", "left").join(parents, "parent", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", (F.col("below") - F.col("above")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
