"""What large sets of hashes share with each other, found by vertical partitioning: the order of all
hashes is cut into fragments, and the pieces that sets have in a fragment are compared there."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightwx.llm.common import releasing, slices

#: Members in a fragment, about. A fragment is compared in memory.
FRAGMENT = 1_000_000
#: A member that so many sets hold, going by one of SAMPLE texts, doesn't have to be looked for in a fragment.
COMMON, SAMPLE = 200_000, 64
#: Bits that tell the members of a fragment apart.
LOW = 40


def common_members(rows: DataFrame, sets_of: Callable[[pa.RecordBatch], dict[int, np.ndarray]], total: int) -> np.ndarray:
    """Members that very many different texts share, such as those of a footer. There are a million at most."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = [s for s in sets_of(batch).values() if len(s)]
            if sets:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets).view(np.int64))], ["member"])

    least = max(COMMON, total // 1_000_000) / SAMPLE
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(SAMPLE)) == 0).dropDuplicates(["text"])
    found = sample.mapInArrow(each, "member long").groupBy("member").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    return np.sort(np.array([r["member"] for r in found.collect()], np.int64).view(np.uint64))


def _cut(fragments: int, common: np.ndarray, sets_of: Callable[[pa.RecordBatch], dict[int, np.ndarray]]):
    """Rows to pieces of their sets, packed by fragment: the sets with a piece there, the size of
    each set and piece, and the members' lower bits, 32 and 8."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = {key: s for key, s in sets_of(batch).items() if len(s)}
            if not sets:
                continue
            keys, sizes = np.fromiter(sets, np.int64, len(sets)), np.array([len(s) for s in sets.values()], np.int32)
            members, owner = np.concatenate(list(sets.values())), np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
            part = ((members >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.uint16 if fragments <= 32768 else np.int32)
            if len(common):  # common members go along with their sets, past the other fragments
                everywhere = np.isin(members, common)
                part[everywhere] = fragments + (keys.view(np.uint64) % np.uint64(fragments))[owner[everywhere]].astype(part.dtype)
            order = np.argsort(part, kind="stable")
            members, owner, ends = members[order], owner[order], np.cumsum(np.bincount(part, minlength=2 * fragments))
            rows: list[list] = [[], [], [], [], [], []]
            for f, (a, b) in enumerate(zip([0, *ends[:-1]], ends, strict=True)):
                if a < b:
                    own, n = np.unique(owner[a:b], return_counts=True)
                    row = (f, keys[own], sizes[own], n.astype(np.int32), members[a:b].astype(np.uint32), (members[a:b] >> np.uint64(32)).astype(np.uint8))
                    for column, x in zip(rows, row, strict=True):
                        column.append(x if isinstance(x, int) else x.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if not i else pa.binary()) for i, c in enumerate(rows)],
                                             ["fragment", "sets", "sizes", "pieces", "low", "high"])

    return cut


def _column(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def _held(low: np.ndarray, high: np.ndarray, used: np.ndarray) -> np.ndarray:
    """For each member in use, in how many sets it is; 0 for the others. Members are counted in sixteen
    slices, as sorting them all at once takes many times their own memory."""
    held = np.zeros(len(low), np.int32)
    for part in range(16):
        at = np.flatnonzero(used & (high & 15 == part))
        _, same, n = np.unique(low[at] | high[at].astype(np.int64) << 32, return_inverse=True, return_counts=True)
        held[at] = n[same]
    return held


def _shared(buckets: int):
    """Of one fragment: for each set the members that other sets have too, and in how many sets each
    is, packed by bucket. All pieces of a set go to the same bucket. Common members, in the fragments after the
    first ``buckets``, are known to be shared and count as the most frequent."""
    @releasing
    def shared(table: pa.Table) -> pa.Table:
        fragment = table.column("fragment")[0].as_py()
        sets, sizes, pieces = _column(table, "sets", np.int64), _column(table, "sizes", np.int32), _column(table, "pieces", np.int32)
        low, high = _column(table, "low", np.uint32), _column(table, "high", np.uint8)
        del table
        first = np.zeros(len(sets), bool)
        first[np.unique(sets, return_index=True)[1]] = True  # a set may come from many rows
        held = _held(low, high, np.repeat(first, pieces))
        if fragment >= buckets:
            fragment, held = buckets, np.where(held > 0, np.int32(2**31 - 1), np.int32(0))
        keep = np.flatnonzero(held > 1)
        owner, held = np.repeat(np.arange(len(sets), dtype=np.int32), pieces)[keep], held[keep]
        members = low[keep] | high[keep].astype(np.int64) << 32
        del low, high, keep
        members += fragment << LOW
        bucket = (sets.view(np.uint64) % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket[owner], kind="stable")
        members, owner, held = members[order], owner[order], held[order]
        del order
        rows = []
        for b, i, j in _runs(bucket[owner]):
            own, n = np.unique(owner[i:j], return_counts=True)
            rows.append((b, sets[own].tobytes(), sizes[own].tobytes(), n.astype(np.int32).tobytes(), members[i:j].tobytes(), held[i:j].tobytes()))
        names = ["bucket", "sets", "sizes", "pieces", "members", "held"]
        return pa.table([pa.array([r[i] for r in rows], pa.binary() if i else pa.int32()) for i in range(len(names))], names)

    return shared


def _runs(values: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Value, start and end of each run of equal values."""
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else values
    return ((int(values[i]), i, j) for i, j in zip(starts, [*starts[1:], len(values)], strict=bool(len(values))))


def _merged(share: int):
    """Of one bucket: each set with all its shared members, if they are enough."""
    @releasing
    def merged(table: pa.Table) -> pa.Table:
        sets, first, owner = np.unique(_column(table, "sets", np.int64), return_index=True, return_inverse=True)
        n, pieces = _column(table, "sizes", np.int32)[first], _column(table, "pieces", np.int32)
        enough = 100 * np.bincount(owner, pieces, len(sets)) >= share * n.astype(float)
        owner = np.repeat(owner.astype(np.int32), pieces)
        keep = enough[owner]
        owner, members, held = owner[keep], _column(table, "members", np.int64)[keep], _column(table, "held", np.int32)[keep]
        del table, keep
        members = members[np.lexsort((members, held, owner))]
        ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(sets))[enough])]).astype(np.int32)
        return pa.table({"set": sets[enough], "n": n[enough], "members": pa.ListArray.from_arrays(pa.array(ends), pa.array(members))})

    return merged


def shared_members(rows: DataFrame, sets_of: Callable[[pa.RecordBatch], dict[int, np.ndarray]], total: int, share: int = 0,
                   size: int = FRAGMENT) -> DataFrame:
    """For each set that shares members with others: ``set``, its size ``n``, and the shared
    ``members``, those in the fewest sets first. Sets that share fewer than ``share`` hundredths of their
    members are left out. sets_of: sets of 64-bit hashes, distinct and sorted, by a key that equal sets
    share; total: members of all sets, about; size: members of a fragment."""
    fragments = max(1, -(-total // size))
    binaries = lambda *names: ", ".join(f"{x} binary" for x in names)
    common = common_members(rows, sets_of, total)
    return (rows.mapInArrow(_cut(fragments, common, sets_of), "fragment int, " + binaries("sets", "sizes", "pieces", "low", "high"))
            .groupBy("fragment").applyInArrow(_shared(fragments), "bucket int, " + binaries("sets", "sizes", "pieces", "members", "held"))
            .groupBy("bucket").applyInArrow(_merged(share), "set long, n int, members array<long>"))
