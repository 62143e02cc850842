"""Byte-level BPE as a finite-state transducer: texts to token ids and back.

Merging byte pairs looks at a whole piece of text at once. The result can still be found from left
to right, as two facts hold for any order of merges: the tokens of a prefix that ends where a token
ends are the prefix's own tokens, and a row of tokens is right if each two neighbours are. So after each
byte one of the tokens that end there fits the tokens before it.

The machine's states are the sets of tokens that have begun and may still go on. A state is made when a text
first leads to it, so only the part of the machine that the texts need is ever built. Tokens are emitted as soon
as none that has begun reaches back over them, which a token's length bounds."""

from __future__ import annotations

import codecs
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from flightwx.llm.common import documents, released, small_batches
from flightwx.llm.tokens import SPLIT, multilingual_vocabulary, read_ranks

#: Pairs of tokens and pieces that are remembered, at most.
PAIRS, PIECES = 400_000, 120_000

#: ``SPLIT`` for texts that are all ASCII, in which Python's own ``re`` finds the same pieces faster.
ASCII_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"""


class State(dict):
    """The bytes of the longest token that has begun; shorter ones are known from it. As a dict: from a
    byte to the next state, the tokens of several bytes that end there, the longest first, and the place after the
    byte alone. A token is given by its length, its id and the place after it, see ``Transducer.after``."""

    __slots__ = ("begun", "machine")

    def __init__(self, machine: Transducer, begun: bytes):
        self.machine, self.begun = machine, begun

    def __missing__(self, byte: int) -> tuple[State, tuple, int]:
        self[byte] = step = self.machine.step(self.begun + bytes([byte]))
        return step


class Pieces(dict):
    """The ids of pieces, 32 bits each, little-endian. Short pieces are remembered."""

    __slots__ = ("machine", "older")

    def __init__(self, machine: Transducer):
        self.machine, self.older = machine, {}

    def __missing__(self, piece: str) -> bytes:
        known = self.older.get(piece)
        if known is None:
            ids = self.machine.piece_ids(piece)
            known = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= 24:
            if len(self) >= PIECES:
                self.older = dict(self)
                self.clear()
            self[piece] = known
        return known


class Transducer(dict):
    """Token ids of pieces of text by the ranks of a vocabulary, which must hold every single byte. As a dict:
    for two tokens, as the place after the first plus the id of the second, whether the second can follow the first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.size = ranks, len(ranks) + 1
        self.tokens = {i: t for t, i in ranks.items()}
        self.lengths = {i: len(t) for t, i in ranks.items()}
        self.prefixes = {t[:i] for t in ranks for i in range(1, len(t))}
        self.states: dict[bytes, State] = {}
        self.pieces = Pieces(self)
        self.merges = lru_cache(PAIRS // 10)(self.merges_of)
        self.start = self.state(b"")

    def state(self, begun: bytes) -> State:
        if begun not in self.states:
            self.states[begun] = State(self, begun)
        return self.states[begun]

    def after(self, token: int) -> int:
        """The place after a token. The place before all tokens is 0."""
        return (token + 1) * self.size

    def step(self, read: bytes) -> tuple[State, tuple, int]:
        suffixes = [read[i:] for i in range(len(read) + 1)]
        ends = tuple((len(s), self.ranks[s], self.after(self.ranks[s])) for s in suffixes[:-2] if s in self.ranks)
        return self.state(next((s for s in suffixes if s in self.prefixes), b"")), ends, self.after(self.ranks[read[-1:]])

    def merges_of(self, token: int) -> list[tuple[int, bytes, bytes]] | None:
        """How merging makes a token of its bytes, of all neighbours that form a token always those of the lowest
        rank first: the rank of each merge, and the first and last part after it. None if it makes something else."""
        t = self.tokens[token]
        parts, done = [t[i:i + 1] for i in range(len(t))], [(-1, t[:1], t[-1:])]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, self.size), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == self.size:
                return None
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            done.append((rank, parts[0], parts[-1]))
        return done

    def __missing__(self, pair: int) -> bool:
        """Follows the merges of both tokens in their common order. They stay apart if no merge across the boundary comes first."""
        if len(self) >= PAIRS:
            self.clear()
        before, token = divmod(pair, self.size)
        right = self.merges(token)
        left = self.merges(before - 1) if before else []
        i, j, fits = 0, 0, left is not None and right is not None
        while fits and left:
            across = self.ranks.get(left[i][2] + right[j][1], self.size)
            one = left[i + 1][0] if i + 1 < len(left) else self.size
            two = right[j + 1][0] if j + 1 < len(right) else self.size
            if across < one and across <= two:  # of equal ranks, the leftmost pair comes first
                fits = False
            elif one == two == self.size:
                break
            elif one <= two:
                i += 1
            else:
                j += 1
        self[pair] = fits
        return fits

    def piece_ids(self, piece: str) -> list[int]:
        data = piece.encode()
        if data in self.ranks:  # stays whole, even if merging doesn't lead to it
            return [self.ranks[data]]
        start = self.start
        ids, state, last = [], start, [0]  # last: the places since then, each after the token that ends there
        for byte in data:
            state, ends, place = state[byte]  # if no longer token fits, the byte alone does
            for length, token, after in ends:
                if self[last[-length] + token]:
                    place = after
                    break
            last.append(place)
            if state is start:
                ids += self.settled(last)
                last = last[-1:]
        return ids + self.settled(last) if len(last) > 1 else ids

    def settled(self, last: list[int]) -> list[int]:
        """The tokens that lead to the last place."""
        ids, at, lengths = [], len(last) - 1, self.lengths
        while at:
            token = last[at] // self.size - 1
            ids.append(token)
            at -= lengths[token]
        ids.reverse()
        return ids

    def encode(self, pieces: Iterable[str]) -> np.ndarray:
        """The ids of all pieces, one after the other."""
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, pieces)), "<u4")


@lru_cache(maxsize=2)
def transducer(path: str) -> Transducer:
    """The transducer for a rank file, one in each Python process."""
    return Transducer(read_ranks(path))


@lru_cache(maxsize=2)
def tokens_of(path: str) -> dict[int, bytes]:
    return {i: t for t, i in read_ranks(path).items()}


@lru_cache(maxsize=1)
def newer_letters() -> np.ndarray:
    """For each code point whether it is a letter or digit to ``regex`` but not to tiktoken, whose Unicode tables are older."""
    letters = r"[\p{L}\p{N}]"
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    plain = tiktoken.Encoding("bytes", pat_str=letters, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
    newer = np.zeros(0x110000, bool)
    newer[code_points("".join(regex.findall(letters, every)))] = True
    newer[code_points(bytes(plain.encode_ordinary(every)).decode())] = False
    return newer


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def split(text: str, pattern: regex.Pattern = regex.compile(SPLIT), ascii_pattern: re.Pattern = re.compile(ASCII_SPLIT)) -> list[str]:
    """The pieces of a text that are encoded separately, as tiktoken cuts them."""
    if text.isascii():
        return ascii_pattern.findall(text)
    points = code_points(text)
    newer = newer_letters()[points]
    if not newer.any():
        return pattern.findall(text)
    plain = np.where(newer, 0xE000, points).astype("<u4")  # a character that is no letter, digit or space
    return [text[m.start():m.end()] for m in pattern.finditer(plain.tobytes().decode("utf-32-le"))]


def decoded(parts: Iterable[np.ndarray], tokens: dict[int, bytes]) -> Iterator[str]:
    """The text of ids that arrive in parts, each character as soon as all its bytes are there. Bytes that
    form no character become U+FFFD."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for ids in parts:
        yield machine.decode(b"".join(map(tokens.__getitem__, ids.tolist())))
    yield machine.decode(b"", final=True)


def token_ids(text: Column, vocabulary: str | None = None) -> Column:
    """Each text's token ids, 32 bits each, little-endian. Null and empty texts have none."""
    path = vocabulary or multilingual_vocabulary()

    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        machine = transducer(path)
        for batch in released(texts):
            yield pa.array([machine.encode(split(x.as_py() or "")).tobytes() for x in batch], pa.binary())

    encode.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(encode, BinaryType())(text)


def token_text(ids: Column, vocabulary: str | None = None, part: int = 1 << 16) -> Column:
    """The text of ids as ``token_ids`` gives them, decoded ``part`` ids at a time. Null stays null; an id that
    the vocabulary doesn't have is an error."""
    path = vocabulary or multilingual_vocabulary()

    def decode(rows: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = tokens_of(path)
        for batch in released(rows):
            yield pa.array([None if not x.is_valid else "".join(decoded((np.frombuffer(x.as_buffer(), "<u4", min(part, x.as_buffer().size // 4 - i), 4 * i)
                            for i in range(0, x.as_buffer().size // 4, part)), tokens)) for x in batch], pa.string())

    decode.__annotations__ = {"rows": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(decode, StringType())(ids)


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``docs`` with the token ids of ``text`` in a column ``ids`` (replaced if there). Every row is kept,
    repeated ones included; null and empty texts get no ids."""
    return small_batches(docs).withColumn("ids", token_ids(F.col("text"), vocabulary))


def encoded_documents(spark, root):
    """Per document: the number of its tokens, and digests of their ids and of the text they decode to."""
    encoded = encode_documents(documents(spark, root).select("doc_id", "text"))
    return encoded.select("doc_id", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(token_text(F.col("ids")).cast("binary"), 256).alias("decoded_sha256"))
