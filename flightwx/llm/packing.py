"""Packing documents into token sequences, similar documents side by side.

A document's hashed vector is projected to a few dimensions and placed on a Hilbert curve, which
keeps close points close. Documents are sorted by range along the curve, and each range is cut
into sequences one after the other."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from flightwx.llm.common import documents, released, small_batches
from flightwx.llm.tokens import default_vocabulary, encoder

#: Buckets of the hashed vectors, dimensions they are projected to, and bits for each of these.
BUCKETS, DIMS, BITS = 1024, 3, 16
#: Tokens of a sequence, and the id that ends a document.
LENGTH, END = 1024, 0


def vector(text: str) -> np.ndarray:
    """Counts of the text's hashed pairs of bytes, of length 1 (0 for texts under two bytes)."""
    data = np.frombuffer(text.encode(), np.uint8)
    pairs = data[:-1].astype(np.uint16) * np.uint16(0x9E35) + data[1:] * np.uint16(0x79B1)
    counts = np.bincount(pairs >> np.uint16(6), minlength=BUCKETS).astype(float)
    return counts / max(np.sqrt(counts @ counts), 1)


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """The place on the Hilbert curve of each row of ``points``, integers of ``bits`` bits.
    After J. Skilling, "Programming the Hilbert curve" (2004), for all rows at once."""
    x = points.T.astype(np.int64)
    for b in range(bits - 1, 0, -1):
        low = (1 << b) - 1
        for i in range(len(x)):
            high = (x[i] >> b & 1).astype(bool)
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            if i:
                x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> b & 1, (1 << b) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | axis >> b & 1
    return key


@F.arrow_udf(LongType())
def curve_place(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    plane = np.random.RandomState(7).standard_normal((BUCKETS, DIMS))
    for batch in released(texts):
        flat = np.array([vector(x.as_py() or "") @ plane for x in batch]).reshape(-1, DIMS)
        yield pa.array(hilbert_keys(((np.arctan(flat) / np.pi + 0.5) * (2**BITS - 1)).astype(np.int64), BITS))


def _pack(vocabulary: str, length: int):
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(vocabulary)
        sequence, used = TaskContext.get().partitionId() << 40, 0
        rows: list[tuple] = []  # finished pieces
        last: list[tuple] = []  # pieces of the sequence that isn't full yet

        def place(piece: tuple, room: int) -> None:
            """Puts (doc_id, start, ids, doc_tokens) into the current sequence and further ones."""
            nonlocal sequence, used, last
            doc, start, ids, total = piece
            while len(ids):
                part, ids = ids[:room - used], ids[room - used:]
                last.append((doc, start, part, total, used))
                start, used = start + len(part), used + len(part)
                if used == room:
                    rows.extend((d, s, len(i), i.tobytes(), t, sequence, o) for d, s, i, t, o in last)
                    sequence, used, last = sequence + 1, 0, []

        def table() -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

        for batch in released(batches):
            for doc, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                ids = np.append(enc.encode_to_numpy(text.as_py() or "", allowed_special="all").astype("<u4"), np.array([END], "<u4"))
                place((doc.as_py(), 0, ids, len(ids)), length)
                if len(rows) >= 4096:
                    yield table()
                    rows.clear()
        rest, total, used, last = last, used, 0, []
        sizes = [1 << b for b in range(total.bit_length() - 1, -1, -1) if total >> b & 1]  # powers of two need no padding
        for doc, start, ids, tokens, _ in rest:
            while len(ids):
                part, ids = ids[:sizes[0] - used], ids[sizes[0] - used:]
                filled = used + len(part) == sizes[0]
                place((doc, start, part, tokens), sizes[0])
                start += len(part)
                sizes = sizes[filled:]
        yield table()

    return pack


def pack_documents(docs: DataFrame, vocabulary: str | None = None, length: int = LENGTH) -> DataFrame:
    """Pieces of documents (``doc_id``, ``text``) in sequences of up to ``length`` tokens: ``start``
    in the document, ``length``, ``ids`` (little-endian, 32 bits each), ``doc_tokens``, ``sequence_id``
    and ``offset`` there.

    Every document ends with token 0; a null or empty text is that token alone. Documents are cut
    where a sequence ends. The last tokens of each range go to sequences whose lengths are powers of
    two, so nothing is padded. Repeated rows are packed each; equal texts are spread over ranges."""
    return (small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text", curve_place("text").alias("key"))
            .repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id", F.xxhash64("text"))
            .select("doc_id", "text")
            .mapInArrow(_pack(vocabulary or default_vocabulary(), length),
                        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"))


def packed_pieces(spark, root):
    """Per piece of a document: where it stands in the document and in its sequence, and a checksum of its tokens."""
    return pack_documents(documents(spark, root)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
