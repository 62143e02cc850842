"""Mixing sources to target weights, with DataFrame functions only.

Words are summed per source, each source gets a target and so a repetition rate, and each
document is emitted ``floor(rate)`` times, plus once more with a probability equal to the
fraction. That draw depends only on a seed and the row's own id and text, so reruns agree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightwx.llm.common import WORD, documents, running_total, spare_name, stored

#: Seeds tried for each source; the one whose draw comes nearest to the target is used.
SEEDS = 32


def _draw(seed, key):
    """A number in [0, 1) from a seed and a row's hash."""
    return F.shiftrightunsigned(F.xxhash64(seed, key), 11) * F.lit(2.0**-53)


def _copies(rate, seed, key):
    whole = F.floor(rate)
    return whole + F.when(_draw(seed, key) < rate - whole, 1).otherwise(0)


def _measured(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a struct column: words in the text, and a hash of the row."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.withColumn(name, F.struct(size.alias("size"), F.xxhash64("doc_id", "text").alias("key")))


def source_plan(docs: DataFrame, weights=(5.0, 2.0, 1.0), most: float = 3.0) -> DataFrame:
    """One row per source: ``source_size`` in words, ``target``, ``rate`` and ``seed``.

    Sources in code-point order take ``weights`` in turn and share all words by them. No target
    exceeds ``most`` times its source's size; what is above is shared among the others by weight
    until none is above. A source without words has target and rate 0. An empty table gives an
    empty plan."""
    rows = stored(_measured(docs.select("doc_id", "text", "source"), "m").select("source", "m.*"), "mix-sizes")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    sources = stored(
        running_total(rows.groupBy("source").agg(F.sum("size").alias("source_size")), "source", F.lit(1), "place")
        .select("source", "source_size", weight.alias("weight"), (F.col("source_size") * most).alias("cap")), "mix-sources")
    level, full = 0.0, -1
    while True:
        at_cap = F.col("cap") <= F.col("weight") * level
        s = sources.agg(
            F.sum("source_size").alias("all"), F.count_if(at_cap).alias("full"),
            F.coalesce(F.sum(F.when(at_cap, F.col("cap"))), F.lit(0.0)).alias("fixed"),
            F.sum(F.when(~at_cap, F.col("weight"))).alias("open")).first()
        if s["full"] == full or not s["open"]:
            break
        full, level = s["full"], (s["all"] - s["fixed"]) / s["open"]
    target = F.least("cap", F.col("weight") * level)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = sources.select("source", "source_size", target.alias("target")).withColumn("rate", rate)
    taken = [F.sum(F.col("size") * _copies(F.col("rate"), F.lit(i), F.col("key"))).alias(f"taken{i}") for i in range(SEEDS)]
    tried = (rows.withColumnRenamed("source", "of").join(sources, F.col("of").eqNullSafe(F.col("source")))
             .groupBy("source", "source_size", "target", "rate").agg(*taken))
    off = F.array(*[F.struct(F.abs(F.col(f"taken{i}") - F.col("target")), F.lit(i).alias("seed")) for i in range(SEEDS)])
    return stored(tried.select("source", "source_size", "target", "rate", F.array_min(off)["seed"].alias("seed")), "mix-plan")


def repetitions(docs: DataFrame, name: str, **plan) -> DataFrame:
    """``docs`` with a struct column ``name``: ``size``, ``source_size``, ``target`` and
    ``copies``, how often the mix takes the row. Null texts and ids, repeated rows and extra
    columns are fine: each row is judged on its own."""
    measured = _measured(docs, name)
    sources = source_plan(docs, **plan).select(F.struct("*").alias("plan_"))
    plan_ = spare_name(measured, "plan_")
    sources = sources.withColumnRenamed("plan_", plan_)
    p, m = F.col(plan_), F.col(name)
    return (measured.join(sources, measured["source"].eqNullSafe(p["source"]), "left")
            .withColumn(name, F.struct(m["size"].alias("size"), p["source_size"].alias("source_size"), p["target"].alias("target"),
                                       _copies(p["rate"], p["seed"], m["key"]).cast("int").alias("copies")))
            .drop(plan_))


def mix(docs: DataFrame, **plan) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it."""
    name = spare_name(docs, "mix_")
    chosen = repetitions(docs, name, **plan).where(F.col(name)["copies"] > 0)
    again = spare_name(chosen, "copy_")
    return chosen.withColumn(again, F.explode(F.sequence(F.lit(1), F.col(name)["copies"]))).select(*[F.col(f"`{c}`") for c in docs.columns])


def mixed_sizes(spark, root):
    """Per document: its words, its source's words and target, and the words the mix takes."""
    m = F.col("m")
    return repetitions(documents(spark, root).select("doc_id", "text", "source"), "m").select(
        "doc_id", m["size"].alias("size"), m["source_size"].alias("source_size"), m["target"].alias("target"),
        (m["size"] * m["copies"]).alias("taken"), m["copies"].alias("copies"))
