"""Quality rules with a verdict for whole hosts.

Each text is measured and held against rules. Failures are then summed per host (a document's
``source``), and each host's failure rate is shrunk towards that of all hosts by a beta prior
fitted to the hosts themselves, so that a small host isn't judged on a few documents. A host's
verdict decides how many failures its documents may have."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from flightwx.llm.common import documents, released, small_batches, spare_name, stored

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of ``WINDOW`` words found more than once in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    factor, step = 0x9E3779B97F4A7C15, 1
    while step < WINDOW:  # from hashes of single words to those of windows, by doubling
        ids = ids[:-step] * np.uint64(factor) + ids[step:]
        factor, step = factor * factor % 2**64, step * 2
    order = np.argsort(ids, kind="stable")
    same = ids[order[1:]] == ids[order[:-1]]
    if not same.any():
        return 0
    edge = np.zeros(len(words) + 1, np.int32)
    starts = np.zeros(n, bool)
    starts[order[1:][same]] = starts[order[:-1][same]] = True
    at = np.flatnonzero(starts)
    edge[at] += 1
    edge[at + WINDOW] -= 1
    return int((np.cumsum(edge) > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = text.encode().split()
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), len(lines), repeated_words(words))


@F.arrow_udf(StructType([StructField(c, LongType()) for c in MEASURES]))
def measures(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in released(texts):
        rows = np.array([measure(x.as_py()) for x in batch], np.int64).reshape(-1, len(MEASURES))
        yield pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(len(MEASURES))], list(MEASURES))


def base_failed(m: Column) -> Column:
    """Too short, or mostly repeated: out, whatever the host."""
    return (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])


def n_faults(m: Column) -> Column:
    """How many of the milder rules a text breaks: symbols, repeated lines, odd word lengths."""
    return ((10 * m["n_symbols"] > m["n_words"]).cast("int") + (10 * m["n_dup_lines"] > 3 * m["n_lines"]).cast("int")
            + ((m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 15 * m["n_words"])).cast("int"))


def host_verdicts(judged: DataFrame, strict: float = 0.5, trusted: float = 0.02) -> DataFrame:
    """One row per ``host`` of ``judged`` (columns ``host`` and boolean ``failed``): its documents,
    failures, shrunk failure ``rate``, and ``allowed``, the milder rules a document may break:
    none on a host whose rate is ``strict`` or more, any on one under ``trusted``, else one.

    The prior's mean is the overall failure rate m. Its strength follows from how much more the
    hosts differ than chance would have them, by the moments of the beta-binomial distribution."""
    hosts = stored(judged.groupBy("host").agg(F.count("*").alias("docs"), F.count_if("failed").alias("failures")), "host-failures")
    s = hosts.agg(F.count("*").alias("h"), F.sum("docs").alias("n"), F.sum("failures").alias("f"),
                  F.sum(F.col("docs").cast("double") ** 2).alias("nn"), F.sum(F.col("failures").cast("double") ** 2 / F.col("docs")).alias("ff")).first()
    mean = s["f"] / s["n"] if s["n"] else 0.0
    strength = 1e6  # hosts no more different than chance
    if 0 < mean < 1 and s["h"] > 1:
        spread = (s["ff"] - s["n"] * mean**2) / (mean * (1 - mean)) - (s["h"] - 1)
        likeness = spread / max(s["n"] - s["nn"] / s["n"] - (s["h"] - 1), 1e-9)
        strength = min(1e6, 1 / min(likeness, 0.999) - 1) if likeness > 1e-6 else 1e6
    rate = (F.col("failures") + strength * mean) / (F.col("docs") + strength)
    return (hosts.withColumn("rate", rate)
            .withColumn("allowed", F.when(F.col("rate") >= strict, 0).when(F.col("rate") < trusted, 3).otherwise(1)))


def measured(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a struct column ``name``: the measures, ``base_failed`` and ``faults``."""
    m = F.col(name)
    return docs.withColumn(name, measures("text")).withColumn(name, F.struct(f"{name}.*", base_failed(m).alias("base_failed"), n_faults(m).alias("faults")))


def with_verdicts(docs: DataFrame, name: str, measures_of_all: DataFrame) -> DataFrame:
    """``docs`` with the host's ``rate`` and the verdict ``kept`` added to the measures in ``name``."""
    j, h = F.col(name), spare_name(docs, "host_")
    hosts = host_verdicts(measures_of_all.select(F.col("source").alias("host"), (j["base_failed"] | (j["faults"] > 0)).alias("failed")))
    kept = ~j["base_failed"] & (j["faults"] <= F.col(h)["allowed"])
    return (docs.join(hosts.select(F.struct("*").alias(h)), docs["source"].eqNullSafe(F.col(h)["host"]), "left")
            .withColumn(name, F.struct(f"{name}.*", F.col(h)["rate"].alias("rate"), kept.alias("kept"))).drop(h))


def judge(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a struct column ``name``: the measures, ``base_failed``, ``faults``, the
    host's shrunk failure ``rate``, and ``kept``. Texts are measured twice, which is cheaper than writing them.

    Null texts count as empty and fail. Documents without a source form one host. A document that
    breaks no rule is always kept. Repeated rows are judged alike."""
    docs = small_batches(docs)
    return with_verdicts(measured(docs, name), name, measured(docs.select("text", "source"), name))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, with their own columns."""
    name = spare_name(docs, "quality_")
    return judge(docs, name).where(F.col(name)["kept"]).select(*[F.col(f"`{c}`") for c in docs.columns])


def document_quality(spark, root):
    """Per document: its measures, whether it fails on its own, and whether it is kept."""
    rows = stored(measured(documents(spark, root).select("doc_id", "text", "source"), "q").drop("text"), "measures")
    return with_verdicts(rows, "q", rows).select("doc_id", "q.*")
