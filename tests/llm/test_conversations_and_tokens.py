"""Token ids, conversation repair and the trie of beginnings, each against a plain version of itself. All
conversations and texts are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex
import tiktoken

from flightwx.llm import byte_pairs, conversation_repair, prefix_trie
from flightwx.llm.tokens import SPLIT, default_vocabulary, multilingual_vocabulary, read_ranks

TURNS = "conv_id long, turn long, role string, text string, cost int, key string"


def odd_texts() -> list[str]:
    r = random.Random(5)
    tokens = list(read_ranks(multilingual_vocabulary()))
    texts = [None, "", " ", "\n\n \t x", "plain words, don't they'll", "naïve Été 中文字 🙂🙂 ՘࢏ 12³", "a" * 30_000 + "-" * 30_000 + "é" * 30_000]
    texts += [b"".join(r.choices(tokens, k=9)).decode(errors="ignore") for _ in range(300)]
    texts += ["".join(r.choices("aeinrst -=\n", k=200)) for _ in range(200)]
    return texts + ["".join(chr(r.choice([32, 97, 98, 10, 0x558, 0x2B73A, 0x1F600, r.randrange(0xD7FF)])) for _ in range(40)) for _ in range(200)]


@pytest.mark.parametrize("path", [default_vocabulary, multilingual_vocabulary])
def test_token_ids_are_those_of_the_library_and_decode_to_the_text(spark, path):
    plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=read_ranks(path()), special_tokens={})
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(odd_texts())], "doc_id long, text string, ids string").repartition(3)
    encoded = byte_pairs.encode_documents(docs, path())
    for row in encoded.withColumn("back", byte_pairs.token_text(encoded.ids, path(), part=7)).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == plain.encode_ordinary(row.text or "")
        assert row.back == (row.text or "")
    assert byte_pairs.encode_documents(docs.limit(0), path()).collect() == []


def test_a_whole_piece_stays_a_token_that_merging_does_not_reach():
    ranks = {bytes([b]): b for b in range(256)} | {b"bc": 256, b"ab": 257, b"abc": 258, b"abd": 259, b"bca": 260, b"xyz": 261}
    plain = tiktoken.Encoding("small", pat_str=r"\w+", mergeable_ranks=ranks, special_tokens={})
    machine = byte_pairs.Transducer(ranks)
    for word in ["xyz", "xyzx", "abcabd", "aabcbca", "abdabcab", "bcabcabc"]:
        assert machine.encode([word]).tolist() == plain.encode_ordinary(word)


def test_a_byte_in_no_longer_token_is_taken_without_comparing_merges():
    machine = byte_pairs.Transducer({bytes([b]): b for b in range(256)} | {b"ab": 256})
    assert machine.encode(["xyz", "xyz", ""]).tolist() == [*b"xyzxyz"] and not machine
    assert machine.encode(["xab"]).tolist() == [*b"x", 256] and len(machine) == 1


def test_ascii_texts_are_cut_as_all_others():
    r = random.Random(3)
    pattern = regex.compile(SPLIT)
    for _ in range(3000):
        text = "".join(r.choices([*map(chr, range(128)), *"'strevmld  \n\t" * 5], k=30))
        assert byte_pairs.split(text) == pattern.findall(text)


def test_decoding_shows_characters_once_they_are_whole():
    tokens = {b: bytes([b]) for b in range(256)}
    parts = [np.array([b], np.uint32) for b in "é🙂".encode() + b"\xff"]
    assert list(byte_pairs.decoded(parts, tokens)) == ["", "é", "", "", "", "🙂", "�", ""]


def conversations(seed: int) -> list[tuple]:
    r = random.Random(seed)
    rows = []
    for conv in range(60):
        for turn in range(r.randrange(1, 9)):
            role = r.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = r.choice(["Yes.", "No!", "and then", " \n", "", None, "Why? \t", f"Text {r.random()}."])
            rows.append((conv if conv else None, r.choice([turn, turn, turn + 2, None]), role, text, 1, "k"))
    rows += [(99, t, ("user", "assistant")[t % 2], f"Line {t}.", 1, "k") for t in range(300)]
    return rows + rows[5:8]


def in_order(rows: list[tuple]) -> dict:
    groups = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        groups[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: sorted(own) for conv, own in groups.items()}


def plain_repair(turns: list[tuple]) -> tuple:
    """Cheapest edits by a search over whole edit sequences, the least in the alphabet first."""
    faults, seen = [], set()
    for _, _, role, text in turns:
        rest = text.strip(conversation_repair.SPACE)
        faults.append("blank" if not rest else "duplicate" if (role, text) in seen else "" if rest[-1] in ".!?" else "truncated")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, state, out = heapq.heappop(queue)
        if i == len(turns) and state in ("", "a"):
            break
        if (i, state) in done:
            continue
        done.add((i, state))
        new = "assistant" if state == "u" else "user"
        heapq.heappush(queue, (cost + 5, audit + "I", i, new[0], (*out, (new, ""))))
        if i < len(turns):
            role, text = turns[i][2:]
            heapq.heappush(queue, (cost + 2, audit + "D", i + 1, state, out))
            if faults[i] in ("", "truncated"):
                more = 5 * (faults[i] == "truncated")
                heapq.heappush(queue, (cost + more + 1, audit + "R", i + 1, new[0], (*out, (new, text))))
                if role[:1] and (role[0] == new[0] or role[0] == "s" and state == ""):
                    heapq.heappush(queue, (cost + more, audit + "K", i + 1, role[0], (*out, (role, text))))
    numbers = [t for known, t, *_ in turns if known]
    count = Counter(faults)
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    return gaps, count["blank"], count["duplicate"], count["truncated"], illegal, cost, audit, [tuple(x) for x in out]


@pytest.mark.parametrize("seed", range(3))
def test_repairs_are_the_cheapest_ones(spark, seed):
    rows = conversations(seed)
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    found = {r[0]: (*r[1:8], [tuple(t) for t in r.repaired]) for r in conversation_repair.repair(turns).collect()}
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == {conv: plain_repair(own) for conv, own in in_order(rows).items()}
    assert conversation_repair.repair(turns.limit(0)).collect() == []


def test_prefix_trie_equals_comparing_all_beginnings(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SHARD", 7)
    r = random.Random(3)
    rows = [(c, t, r.choice(["user", None]), r.choice(["a b", "c", None]), 1, "k") for c in range(1, 90) for t in range(r.randrange(0, 6)) if c % 7]
    rows += [(c, t, "user", f"shared words {t}", 1, "k") for c in range(200, 240) for t in range(3)] + [(None, 0, "user", "no id", 1, "k")]
    ids = [*range(1, 90), *range(200, 240)]
    own = {c: [] for c in ids} | {c: [t[2:] for t in turns] for c, turns in in_order(rows).items() if c}
    members = defaultdict(list)
    for c in ids:
        for d in range(len(own[c]) + 1):
            members[tuple(own[c][:d])].append(c)
    children = Counter(node[:-1] for node in members if node)
    want = set()
    for node, convs in members.items():
        under = [x for x in members if x[:len(node)] == node]
        ends = ",".join(str(c) for c in convs if len(own[c]) == len(node))
        saved = sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in under if x)
        want.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node],
                  sum(not children[x] for x in under), saved, hashlib.sha256(ends.encode()).hexdigest()))
    turns = spark.createDataFrame(rows, TURNS).repartition(4)
    found = prefix_trie.prefix_trie(turns, spark.createDataFrame([(c,) for c in ids], "conv_id long")).collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want
    assert prefix_trie.prefix_trie(turns.limit(0)).collect() == []
