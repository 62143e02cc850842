"""Repairing conversations whose turns are out of order: lost, blank, repeated or cut off.

A conversation is well formed if its roles read ``(s?(ua)+)?``: an optional system turn, then user and
assistant in turn. Turns can be kept, given another role, deleted or inserted, each at a cost. The cheapest
edits are the cheapest way through a graph with a node for each place between turns and each state of that
pattern; a pass from the last turn to the first gives every node the cost that is left from there.

Of several ways with the least cost, the one whose edits come first in the alphabet is taken. Edits on
cheapest ways are ranked by the next 1, 2, 4 ... edits that follow: twice as many are compared by pairing an edit's
rank with that of the edit so far ahead. The pointers to these edits then lead along the whole way."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightwx.llm.common import released, small_batches

#: Edits in the order of their initials, and their costs. A turn that was cut off costs more unless it is deleted.
EDITS = np.frombuffer(b"DIKR", np.uint8)
DELETE, INSERT, KEEP, REROLE = range(4)
COST, CUT_OFF = np.array([2, 5, 0, 1]), 5
#: States: nothing yet, after system, after user, after assistant. A conversation may end in ENDS.
ENDS = (0, 3)
#: The state after a user or assistant turn, the only one that fits there, and after a kept turn by its
#: initial (s, u, a, other).
NEXT = np.array([2, 2, 3, 2])
KEPT = np.array([[1, 2, -1, -1], [-1, 2, -1, -1], [-1, -1, 3, -1], [-1, 2, -1, -1]])
#: More than any conversation can cost.
NEVER = 1 << 50
#: White space that doesn't count as text.
SPACE = "\x20\x09\x0a\x0b\x0c\x0d"

def costs_left(sizes: np.ndarray, initial: np.ndarray, gone: np.ndarray, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least cost from each node to the end, and where each edit leads with which cost. Conversations of
    ``sizes`` turns stand one after the other; each has a place more than turns, and each place four nodes."""
    starts = np.cumsum(sizes + 1) - sizes - 1
    places = int((sizes + 1).sum())
    row = np.full(places, -1)  # the turn after each place
    last = starts + sizes
    row[np.delete(np.arange(places), last)] = np.arange(len(initial))
    turn = row >= 0
    target = np.full((places, 4, 4), -1)
    price = np.full((places, 4, 4), NEVER)
    here = 4 * np.arange(places)[:, None]
    target[:, :, INSERT], price[:, :, INSERT] = here + NEXT, COST[INSERT]
    target[turn, :, DELETE], price[turn, :, DELETE] = here[turn] + 4 + np.arange(4), COST[DELETE]
    extra = np.where(gone, NEVER, CUT_OFF * cut)[:, None]
    kept = KEPT[:, initial].T
    target[turn, :, KEEP], price[turn, :, KEEP] = here[turn] + 4 + kept, np.where(kept < 0, NEVER, COST[KEEP] + extra)
    target[turn, :, REROLE], price[turn, :, REROLE] = here[turn] + 4 + NEXT, COST[REROLE] + extra
    left = np.full(4 * places, NEVER)
    for s in ENDS:
        left[4 * last + s] = 0
    longest = np.argsort(-sizes, kind="stable")
    ordered, running = last[longest], len(sizes)
    for back in range(int(sizes.max(initial=-1)) + 1):  # the same distance from the end in all conversations at once
        while running and sizes[longest[running - 1]] < back:
            running -= 1
        at = ordered[:running] - back
        nodes = 4 * at[:, None] + np.arange(4)
        if back:
            edits = [DELETE, KEEP, REROLE]
            left[nodes] = np.minimum((price[at][:, :, edits] + left[target[at][:, :, edits]]).min(2), NEVER)
        for _ in range(2):  # more than two insertions in a row are never cheapest
            left[nodes] = np.minimum(left[nodes], COST[INSERT] + left[nodes[:, NEXT]])
    return left, np.stack([target, price])


def cheapest_edits(sizes: np.ndarray, initial: np.ndarray, gone: np.ndarray, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each conversation's cost, then all edits in order: the conversation, the edit, and its place and the state after it in one number."""
    left, (target, price) = costs_left(sizes, initial, gone, cut)
    roots = 4 * (np.cumsum(sizes + 1) - sizes - 1)
    node, edit = np.divmod(np.flatnonzero((price + left[target] == left.reshape(-1, 4, 1)) & (price < NEVER)), 4)
    end = target.reshape(-1)[4 * node + edit]
    rank, ahead, pointers = edit + 1, end, []
    while True:
        # The best edit at each node by the ranks so far; none where a conversation ends.
        order = np.lexsort((rank, node))
        best = np.full(len(left), -1)
        first = order[np.concatenate([[True], np.diff(node[order]) > 0])] if len(order) else order
        best[node[first]] = first
        following = np.where(ahead < 0, -1, best[ahead])
        pointers.append(following)
        if (following < 0).all():
            break
        pair = rank * (int(rank.max()) + 1) + np.where(following < 0, 0, rank[following])
        rank = np.unique(pair, return_inverse=True)[1] + 1
        ahead = np.where(following < 0, -1, ahead[following])
    way = best[roots]
    owner = np.flatnonzero(way >= 0)
    way, step = way[owner], np.zeros(len(owner), int)
    for power in range(len(pointers) - 1, -1, -1):
        more = pointers[power][way]
        own = more >= 0
        way, owner, step = np.concatenate([way, more[own]]), np.concatenate([owner, owner[own]]), np.concatenate([step, step[own] + (1 << power)])
    order = np.lexsort((step, owner))
    way, owner = way[order], owner[order]
    return left[roots], owner, edit[way], np.stack([node[way] // 4, end[way] % 4])


def first_turns(ids: pa.Array) -> np.ndarray:
    """Where a new conversation begins among sorted turns."""
    value, null = np.asarray(pc.fill_null(ids, 0)), np.asarray(pc.is_null(ids))
    return np.flatnonzero(np.concatenate([[True], (value[1:] != value[:-1]) | (null[1:] != null[:-1])])[:len(ids)])


def missing_turns(turn: pa.Array, starts: np.ndarray) -> np.ndarray:
    """How many numbers each conversation lacks between its first and last ``turn``; nulls come first in each."""
    known, value = np.asarray(pc.is_valid(turn)), np.asarray(pc.fill_null(turn, 0))
    new = known.copy()
    new[1:] &= (value[1:] != value[:-1]) | ~known[:-1]
    new[starts] = known[starts]
    last = np.append(starts[1:], len(value)) - 1
    first = np.minimum(starts + np.add.reduceat(~known, starts, dtype=np.int64), last)
    return np.where(known[last], value[last] - value[first] + 1 - np.add.reduceat(new, starts, dtype=np.int64), 0)


def _repaired(table: pa.Table) -> pa.RecordBatch:
    """Whole conversations, their turns in order."""
    table = table.combine_chunks()
    column = lambda name: np.asarray(table.column(name))
    starts, n = first_turns(table.column("conv_id")), len(table)
    sizes = np.diff(np.append(starts, n))
    conversation = np.repeat(np.arange(len(sizes)), sizes)
    keys = np.stack([conversation, column("a"), column("b")])
    order = np.lexsort((np.arange(n), *keys))
    repeated = np.zeros(n, bool)
    repeated[order[1:]] = (keys[:, order[1:]] == keys[:, order[:-1]]).all(0)
    initial, blank = column("initial"), column("blank")
    repeated &= ~blank
    cut = column("cut") & ~blank & ~repeated
    fits = np.isin(4 * initial[:-1] + initial[1:], (0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1))
    illegal = np.append(False, ~fits & (conversation[1:] == conversation[:-1]))
    cost, owner, edit, (place, state) = cheapest_edits(sizes, initial, blank | repeated, cut)

    stays = edit != DELETE
    row = pa.array(place - owner, mask=edit == INSERT).filter(pa.array(stays))
    named = pa.array(np.where(state == 3, "assistant", "user")[stays].tolist(), pa.string())
    role = pc.if_else(pa.array((edit == KEEP)[stays]), table.column("role").take(row).combine_chunks(), named)
    text = pc.fill_null(table.column("text").take(row).combine_chunks(), "")
    ends = lambda own: np.concatenate([[0], np.cumsum(np.bincount(own, minlength=len(sizes)))]).astype(np.int32)
    audit = pa.StringArray.from_buffers(len(sizes), pa.py_buffer(ends(owner)), pa.py_buffer(EDITS[edit].tobytes()))
    repaired = pa.ListArray.from_arrays(pa.array(ends(owner[stays])), pa.StructArray.from_arrays([role, text], ["role", "text"]))
    counts = [np.add.reduceat(x, starts, dtype=np.int64) for x in (blank, repeated, cut, illegal)]
    columns = [table.column("conv_id").take(pa.array(starts)).combine_chunks(), pa.array(missing_turns(table.column("turn"), starts)), *map(pa.array, counts), pa.array(cost), audit, repaired]
    return pa.RecordBatch.from_arrays(columns, ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"])


def _whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repairs sorted turns as soon as their conversation has ended."""
    held: list[pa.RecordBatch] = []
    for batch in released(batches):
        ids = batch.column("conv_id")
        starts = first_turns(ids)
        if held and len(ids) and held[-1].column("conv_id")[-1] == ids[0]:
            starts = starts[1:]
        if len(starts):
            whole = pa.Table.from_batches([*held, batch.slice(0, int(starts[-1]))])
            if len(whole):
                yield _repaired(whole)
            held, batch = [], batch.slice(int(starts[-1]))
        if len(batch):
            held.append(batch)
    if held:
        yield _repaired(pa.Table.from_batches(held))


def repair(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``): its faults, the cheapest
    edits that mend it, and the repaired turns.

    Turns are taken by ``turn``, nulls first, then by role and text. ``gaps`` counts missing numbers between
    the first and last ``turn``. Each turn's first fault counts: ``blank``, ``duplicate`` (role and text seen
    earlier in the conversation) or ``truncated`` (doesn't end in ``.``, ``!`` or ``?``). ``illegal`` counts
    neighbours whose roles can't follow each other. ``audit`` holds the initials of the edits: Keep, Rerole (name
    another role), Delete, Insert an empty turn; blank and repeated turns are always deleted. ``repaired`` holds the
    role and text of each turn.

    Null roles and texts are empty, a null ``conv_id`` is a conversation of its own, other columns are ignored,
    and an empty table gives an empty result. A task holds one conversation at a time, as a row of the result does."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rest = F.rtrim(text, F.lit(SPACE))
    initial = F.when(role == "", 3).otherwise((F.instr(F.lit("sua"), F.substring(role, 1, 1)) + 3) % 4)
    rows = small_batches(turns).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), initial.cast("long").alias("initial"),
        (rest == "").alias("blank"), (~F.substring(rest, -1, 1).isin(".", "!", "?")).alias("cut"), F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        _whole_conversations, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired array<struct<role:string,text:string>>")


def digest(repaired: Column) -> Column:
    """SHA-256 of the lines ``role:text`` of repaired turns."""
    return F.sha2(F.array_join(F.transform(repaired, lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n"), 256)
