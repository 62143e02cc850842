"""Finding secrets in texts: by known forms, and by how badly a vocabulary compresses them.

Words of a language take few tokens for their length; random strings take one for every one or
two characters. So a long string with a low number of characters per token is reported, unless it
has the form of a digest or an identifier. Paths and assignments join such strings to ordinary
words, so the parts between signs are judged as well, alone and with their neighbours."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from flightwx.llm.common import documents, released, small_batches, spare_name
from flightwx.llm.tokens import default_vocabulary, encoder

#: Known forms, in the order in which spans with the same start are listed.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "random")

#: Strings that are tested for randomness, and forms of digests and identifiers among them.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
KNOWN = re.compile(r"[A-Za-z]+[_/+=-][A-Za-z_/+=-]*|([0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{128}"
                   r"|[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}|[0-9_+-]+|[A-Z]?[a-z]+)=*")
CHARS_PER_TOKEN = 2.0

#: Parts of these strings, the ordinary ones among them, and digests and identifiers between other parts.
PART = re.compile(r"[A-Za-z0-9]+(?:=+$)?")
PLAIN = re.compile(r"[A-Z]?[a-z]+|[0-9]+")
DIGEST = re.compile(r"(?<![A-Za-z0-9])(?:[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
                    r"|[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{128})(?![A-Za-z0-9])")
#: Characters of a random string, at least; what a sign between two parts counts against joining
#: them, as random strings have few; how much ordinary text ends a string; and characters of a part
#: that is too short to tell.
SHORTEST, SIGN, GAP, END = 20, 1, 5, 3

SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())]))


def random_parts(string: str, taken: list[tuple[int, int]], enc) -> list[tuple[int, int]]:
    """Start and end of each run of parts of ``string`` that has too many tokens for its length.
    Parts that overlap a span in ``taken`` belong to no run."""
    mask = bytearray(len(string))
    for a, b in [*taken, *(m.span() for m in DIGEST.finditer(string))]:
        a, b = max(a, 0), min(b, len(string))
        mask[a:b] = b"x" * (b - a)
    parts = [m.span() for m in PART.finditer(string) if not any(mask[m.start():m.end()])]
    joined = [a - b <= 2 and "=" not in string[b:a] for (_, b), (a, _) in zip(parts, parts[1:], strict=False)]
    runs, first, last, total, best = [], 0, -1, 0.0, 0.0
    for i, (a, b) in enumerate(parts):
        own = CHARS_PER_TOKEN * len(enc.encode_ordinary(string[a:b])) - (b - a)
        if PLAIN.fullmatch(string, a, b):
            own = min(own, 0)
        total -= SIGN
        if total < 0 or total <= best - GAP or not joined[i - 1]:
            runs.append((first, last))
            first, last, total, best = i, i - 1, 0, 0
        total += own
        if total > best or own > 0 and b - a >= SHORTEST:
            last, best = i, max(total, best)
    found = []
    for i, j in [*runs, (first, last)]:
        if i <= j:  # the ends of a random string can look ordinary when a sign cuts them off
            i -= i > 0 and joined[i - 1] and parts[i - 1][1] - parts[i - 1][0] <= END
            j += j + 1 < len(parts) and joined[j] and parts[j + 1][1] - parts[j + 1][0] <= END
            a, b = max(parts[i][0], found[-1][1] if found else 0), parts[j][1]
            if b - a >= SHORTEST - 2:  # a sign at either end may belong to it
                found.append((a, b))
    return found


def spans_of(text: str, enc) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start and kind. Random strings are reported only
    where no known form was found."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    longest = max(map(len, text.split()), default=0)
    if longest >= 16:
        found += [("hex", *m.span()) for m in HEX.finditer(text)]
    if longest >= SHORTEST:
        known = list(found)
        for m in CANDIDATE.finditer(text):
            at = m.start()
            taken = [(a - at, b - at) for _, a, b in known if a < m.end() and at < b]
            if not taken and not KNOWN.fullmatch(m[0]) and len(m[0]) < CHARS_PER_TOKEN * len(enc.encode_ordinary(m[0])):
                found.append(("random", *m.span()))
            else:
                found += [("random", at + a, at + b) for a, b in random_parts(m[0], taken, enc)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: Column, vocabulary: str | None = None) -> Column:
    """An array of (kind, start, end) for each text; empty for null and empty texts."""
    path = vocabulary or default_vocabulary()

    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        enc = encoder(path)
        for batch in released(texts):
            rows = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans_of(x.as_py() or "", enc)] for x in batch]
            yield pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    scan.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(scan, SPANS)(text)


def redact(docs: DataFrame, vocabulary: str | None = None, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark`` and ``n_chars``, if there,
    brought up to date. Texts without secrets, nulls and all other columns stay as they are."""
    name = spare_name(docs, "spans_")
    s = F.col(name)
    # Overlapping spans become one: the text between the ends reached so far and the next start is kept.
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    step = lambda acc, x: F.struct(
        F.when(x["start"] >= acc["at"], F.concat(acc["out"], F.substring("text", acc["at"] + 1, x["start"] - acc["at"]), F.lit(mark))).otherwise(acc["out"]).alias("out"),
        F.greatest(acc["at"], x["end"]).alias("at"))
    clean = F.aggregate(s, start, step, lambda acc: F.concat(acc["out"], F.substring("text", acc["at"] + 1, F.length("text"))))
    out = small_batches(docs).withColumn(name, secret_spans(F.col("text"), vocabulary)).withColumn("text", F.when(F.size(s) > 0, clean).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.size(s) > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return out.drop(name)


def document_secrets(spark, root):
    """Per document: how many secrets of each known form it holds, a digest of their places, and
    the places of all secrets."""
    line = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    s = F.col("found")
    of = lambda kind: F.size(F.filter(s, lambda x: x["kind"] == kind)).cast("long")
    return documents(spark, root).select("doc_id", secret_spans(F.col("text")).alias("found")).select(
        "doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
        F.sha2(line(F.filter(s, lambda x: x["kind"] != "random")), 256).alias("base_sha256"), line(s).alias("spans"))
