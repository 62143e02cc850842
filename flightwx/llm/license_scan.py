"""Finding license notices in texts, whole or slightly changed, by voting on diagonals.

Hashes of all runs of words are joined to their positions in a few templates. Matches of one
template that keep their distance lie on one diagonal; diagonals close to each other belong to
one copy with words added or left out. What they cover of the template together decides."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StringType, StructField, StructType

from flightwx.llm.common import documents, gram_hashes, lists, text_key, word_hashes

#: Phrases that name a license outright.
NAMES = (("gnu general public license", "gpl"), ("apache license", "apache"), ("cc by", "cc-by"), ("mit license", "mit"))

#: Further phrases with their labels.
MORE_NAMES = (("cc by nc", "cc-by-nc"), ("cc by sa", "cc-by-sa"), ("cc by nd", "cc-by-nd"), ("gnu lesser general public license", "lgpl"),
              ("gnu affero general public license", "agpl"), ("mozilla public license", "mpl"), ("bsd license", "bsd"), ("creative commons attribution", "cc-by"))

#: Openings of license notices, as published with the licenses.
NOTICES = (
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the "
     "Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
     "copies of the Software", "mit"),
    ("Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License. You may obtain a copy of the License at", "apache"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
     "Free Software Foundation, either version 3 of the License, or any later version", "gpl"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "bsd"),
)

#: Words in a run: for phrases, and for notices.
SHORT, LONG = 2, 5
#: Words by which a copy may shift against its template, and how much of a notice must be there.
SHIFT, COVER = 6, 0.6

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
SPLIT = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
SPLIT_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

SPANS = ArrayType(StructType([StructField("label", StringType()), StructField("named", BooleanType()), StructField("start", LongType()),
                              StructField("end", LongType()), StructField("score", DoubleType())]))


def runs(text: str | None) -> np.ndarray:
    """Hashes of all runs of SHORT words, then of all runs of LONG words."""
    words = word_hashes((text or "").encode().translate(SPLIT).split())
    return np.concatenate([gram_hashes(words, SHORT), gram_hashes(words, LONG)]).view(np.int64)


@F.arrow_udf(ArrayType(LongType()))
def run_hashes(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        yield lists([runs(x.as_py()) for x in batch], pa.int64())


def templates() -> list[tuple[str, str, bool, int]]:
    """(text, label, whether it is one of NAMES, words in a run)"""
    return [(t, label, kind is NAMES, SHORT) for kind in (NAMES, MORE_NAMES) for t, label in kind] + [(t, label, False, LONG) for t, label in NOTICES]


def template_runs(spark: SparkSession) -> DataFrame:
    """Each run of each template with its place. As many rows as the templates have words."""
    rows = []
    for i, (text, _, _, k) in enumerate(templates()):
        words = word_hashes(text.encode().translate(SPLIT).split())
        rows += [(int(h), i, q) for q, h in enumerate(gram_hashes(words, k).view(np.int64))]
    return spark.createDataFrame(rows, "run long, template int, q int")


def merge_diagonals(votes: list[dict]) -> list[dict]:
    """The spans that a text's votes give. votes: template, diagonal (place in the text less place
    in the template) and the places in the template that matched there."""
    known, by = templates(), defaultdict(list)
    for v in votes:
        by[v["template"]].append((v["diagonal"], sorted(v["places"])))
    out = []
    for t, diagonals in by.items():
        text, label, named, k = known[t]
        size, group = len(text.encode().translate(SPLIT).split()), []
        for d, places in [*sorted(diagonals), (None, [])]:
            if group and (d is None or k == SHORT or d - group[-1][0] > SHIFT):
                covered = {q + i for _, qs in group for q in qs for i in range(k)}
                score = len(covered) / size
                if score >= (1 if k == SHORT else COVER) and (k != SHORT or len(group[0][1]) == size - k + 1):
                    out.append({"label": label, "named": named, "start": min(d0 + qs[0] for d0, qs in group),
                                "end": max(d0 + qs[-1] + k for d0, qs in group), "score": score})
                group = []
            group.append((d, places))
    return sorted(out, key=lambda s: (s["start"], s["end"], s["label"]))


@F.arrow_udf(SPANS)
def verified(votes: Iterator[pa.Array]) -> Iterator[pa.Array]:
    kind = pa.list_(pa.struct([("label", pa.string()), ("named", pa.bool_()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
    for batch in votes:
        yield pa.array([merge_diagonals(x.as_py()) for x in batch], kind)


def license_spans(docs: DataFrame) -> DataFrame:
    """``docs`` (columns ``doc_id`` and ``text``) as ``doc_id``, ``n_words`` and ``spans``: label,
    whether an outright name matched, first word, end, and the share of the template found.

    Equal texts are searched once. Null and empty texts have no words and no spans; repeated
    rows and ids stay."""
    n = F.coalesce(F.regexp_count("text", F.lit(SPLIT_WORD)), F.lit(0)).cast("long")
    rows = docs.select("doc_id", n.alias("n_words"), text_key(F.col("text")).alias("key"))
    places = docs.select(text_key(F.col("text")).alias("key"), n.alias("n"), F.posexplode(run_hashes("text")).alias("at", "run"))
    p = F.when(F.col("at") < F.col("n") - (SHORT - 1), F.col("at")).otherwise(F.col("at") - F.greatest(F.col("n") - (SHORT - 1), F.lit(0)))
    found = (places.join(F.broadcast(template_runs(docs.sparkSession)), "run")
             .groupBy("key", "template", (p - F.col("q")).alias("diagonal")).agg(F.collect_set("q").alias("places"))
             .groupBy("key").agg(F.collect_list(F.struct("template", "diagonal", "places")).alias("votes"))
             .select("key", verified("votes").alias("spans")))
    return rows.join(found, "key", "left").select("doc_id", "n_words", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def document_licenses(spark, root):
    """Per document: how often and where licenses are named outright, the labels found, and the
    best match with a template."""
    s = F.col("spans")
    named = F.filter(s, lambda x: x["named"])
    labels = lambda x: F.array_join(F.array_sort(F.array_distinct(F.transform(x, lambda y: y["label"]))), ",")
    starts = F.transform(named, lambda x: x["start"])
    return license_spans(documents(spark, root)).select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(named).alias("base_labels"), labels(s).alias("labels"), F.coalesce(F.array_max(F.transform(s, lambda x: x["score"])), F.lit(0.0)).alias("score"))
