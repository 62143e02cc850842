"""Judging page addresses by host rules and a list of blocked addresses, with DataFrame
functions only.

The list may be far larger than memory. A blocked Bloom filter of bounded size, built from it
and broadcast, lets most unlisted addresses pass at once; the few possible hits go on to an
exact join with the list, which removes the false ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (verdict, host, start of the path). A rule fits its host and all subdomains.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))

#: Blocks of the filter, each of 4 words of 64 bits. The filter takes up to 10 MB, whatever the
#: list's length; a longer list only sends more addresses to the exact join.
BLOCKS = 1 << 18
LANES = 4


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def canonical_url(url: Column) -> Column:
    """One spelling for addresses of the same page: no scheme, leading ``www.``, default port,
    fragment, tracking parameters or closing slash. Null without ``://``."""
    host, path = url_parts(url)
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(r"^(utm_[a-z]+|ref|gclid|fbclid)(=|$)")))
    page = F.concat(F.regexp_replace(F.regexp_replace(host, r"^www\.", ""), r":(80|443)$", ""), F.regexp_replace(path, r"/+$", ""))
    return F.when(F.instr(url, "://") > 0, F.concat_ws("?", page, F.when(F.size(kept) > 0, F.array_join(kept, "&"))))


def _bits(key: Column) -> tuple[Column, list[Column]]:
    """The block of a key, and the bit it sets in each word of that block."""
    h = F.xxhash64(F.lit(7), key)
    lanes = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(h, 6 * i).bitwiseAND(63).cast("int")) for i in range(LANES)]
    return F.pmod(F.xxhash64(F.lit(8), key), F.lit(BLOCKS)).cast("int"), lanes


def possible_hits(rows: DataFrame, key: str, listed: DataFrame, listed_key: str) -> DataFrame:
    """``rows`` with a boolean ``possible``: false only where ``key`` isn't in the list."""
    block, lanes = _bits(F.col(listed_key))
    bloom = (listed.where(F.col(listed_key).isNotNull()).select(block.alias("block_"), *[x.alias(f"w{i}_") for i, x in enumerate(lanes)])
             .groupBy("block_").agg(*[F.bit_or(f"w{i}_").alias(f"w{i}_") for i in range(LANES)]))
    block, lanes = _bits(F.col(key))
    hit = F.lit(True)
    for i, x in enumerate(lanes):
        hit &= F.col(f"w{i}_").bitwiseAND(x) == x
    return (rows.join(F.broadcast(bloom), block == F.col("block_"), "left")  # at most BLOCKS rows
            .withColumn("possible", F.coalesce(hit, F.lit(False))).drop("block_", *[f"w{i}_" for i in range(LANES)]))


def best_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` (like ``net/``) and ``verdict``."""
    best = F.lit(None)
    for verdict, at, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == at) | F.endswith(host, F.lit(f".{at}"))) & F.startswith(path, F.lit(start))
        best = F.when(fits, F.struct(F.lit(at + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(best)
    return best


def judge_urls(pages: DataFrame, listed: DataFrame, rules=RULES) -> DataFrame:
    """Per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``listed``.

    The longest fitting rule decides. Without one, a page is blocked if its canonical address is
    that of an ``url`` in ``listed``. Null addresses and those without ``://`` have an empty host
    and path and are allowed. Repeated rows stay, each judged alike; the list may repeat too."""
    host, path = url_parts(F.coalesce("url", F.lit("")))
    rule = best_rule(F.col("host"), F.col("path"), rules)
    keys = listed.select(canonical_url(F.col("url")).alias("listed_")).where("listed_ is not null")
    judged = (pages.select("page_id", host.alias("host"), path.alias("path"), canonical_url(F.col("url")).alias("key_"))
              .withColumn("rule_", rule))
    tested = possible_hits(judged, "key_", keys, "listed_")
    sure = tested.where(~F.col("possible")).withColumn("listed", F.lit(False))
    exact = tested.where("possible").join(keys.distinct(), F.col("key_") == F.col("listed_"), "left").withColumn("listed", F.col("listed_").isNotNull()).drop("listed_")
    verdict = F.coalesce(F.col("rule_")["verdict"], F.when(F.col("listed"), "block").otherwise("allow"))
    return sure.unionByName(exact).select("page_id", "host", "path", F.col("rule_")["rule"].alias("rule"), verdict.alias("verdict"), "listed")
