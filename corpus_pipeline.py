"""Preparing a document corpus for training: bad documents go, one document of each group of near
duplicates stays, secrets are blanked, sources are mixed to their target weights, and the result is
packed into token sequences.

    from corpus_pipeline import run
    run(spark, "<folder holding documents.parquet>").write.parquet("<new folder>")

Every stage takes null values, empty tables, repeated rows and extra columns; the operators it calls say
what becomes of them. All stages but the last keep the columns of their input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightwx.llm import common, mixing, near_duplicates, packing, quality, secret_scan


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules under their host's verdict."""
    return quality.good_documents(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return near_duplicates.one_of_each(docs)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    return secret_scan.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mixing.mix(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences, similar documents side by side."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("secret scan", blank_secrets),
    ("source mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on ``documents``; what each but the last returns is written to the shared folder."""
    docs = common.documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = common.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
