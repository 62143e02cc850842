"""Archives, the URL filter and vector search on small made-up rows."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
from pyspark.sql import functions as F

from flightwx.llm import neighbours, url_filter, warc
from flightwx.sources.tables import fresh_dir

PAGES = [(5, "http://a/5", "<p>é</p>"), (3, None, "<p>é</p>"), (9, "http://a/ 9\n", "x" * 5000), (1, "u", None), (2, "u", ""), (None, "n", "alone"), (7, "u", "<p>é</p>"), (7, "u", "<p>é</p>")]


def test_archives_hold_every_page_and_are_the_same_each_time(spark):
    pages, written = spark.createDataFrame(PAGES, "page_id long, url string, html string"), []
    for n in (1, 4):
        path = fresh_dir(spark, "archives")
        files = warc.write_archives(pages.repartition(n), path, shard_bytes=4000, file_bytes=300)
        written.append(sorted(map(tuple, files.collect())))
        got = warc.read_archives(spark, path).collect()
        assert len(got) == len(PAGES)
    assert written[0] == written[1] and len(written[0]) > 2
    first = {"<p>é</p>": 3, "": 1, "x" * 5000: 9, "alone": None}
    want = []
    for page, url, html in PAGES:
        data, to = (html or "").encode(), first[html or ""]
        again = page != to
        want.append((page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if again else "response", to if again else None, None if again else data))
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in got]
    assert sorted(got, key=str) == sorted(want, key=str)
    path = fresh_dir(spark, "archives")
    assert warc.write_archives(pages.limit(0), path).count() == 0 and warc.read_archives(spark, path).count() == 0


def test_compressed_size_decides_where_files_end(spark):
    pages = spark.range(300).selectExpr("id page_id", "'u' url", "array_join(transform(sequence(1, 50), i -> sha1(string(1000 * id + i))), ' ') html")
    shard, file = warc.SHARD_BYTES // 1000, warc.FILE_BYTES // 1000  # in the same proportion
    sizes = [r.bytes for r in warc.write_archives(pages, fresh_dir(spark, "archives"), shard_bytes=shard, file_bytes=file).collect()]
    assert sum(size >= file for size in sizes) > len(sizes) / 2


def test_urls_are_judged_by_the_longest_rule_then_by_the_list(spark):
    urls = ["https://WWW.Example.net/en/1?x", "http://example.net/de/", "http://example.net", "http://a.example.com/de/x#y", "http://notexample.com/de/", "ftp://b.org/fr/",
            "http://spam.org/p/?utm_source=a&b=1#t", "https://www.spam.org/p?b=1", "http://spam.org/q", "no address", None, "http://spam.org/q"]
    listed = spark.createDataFrame([("http://spam.org:80/p/?b=1&ref=z",), (None,), ("http://x.net/",), ("http://spam.org:80/p/?b=1&ref=z",)], "url string")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [(r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, listed).orderBy("page_id").collect()]
    assert got == [
        ("www.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/de/", "net/", "block"), ("example.net", "", None, "allow"),
        ("a.example.com", "/de/x", "example.com/de/", "block"), ("notexample.com", "/de/", None, "allow"), ("b.org", "/fr/", "org/fr/", "allow"),
        ("spam.org", "/p/", None, "block"), ("www.spam.org", "/p", None, "block"), ("spam.org", "/q", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("spam.org", "/q", None, "allow")]
    assert url_filter.judge_urls(pages, listed.limit(0)).where("listed").count() == 0 and url_filter.judge_urls(pages.limit(0), listed).count() == 0


def test_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAST", 100)
    monkeypatch.setattr(neighbours, "BLOCK", 64)
    points = np.random.RandomState(0).standard_normal((1500, 8)).astype(np.float32)
    points[200:400] = points[0]  # many equal vectors
    odd = [(2000, None), (2100, [0.0] * 8), (2200, [1.0] * 7 + [None]), (2300, [1.0] * 7 + [float("nan")]), (2400, [float("inf")] * 8), (2500, [1.0]), (None, [1.0] * 8), (5, points[5].tolist())]
    table = spark.createDataFrame([*enumerate(points.tolist()), *odd], "vec_id long, embedding array<float>")
    got, hits = {}, 0
    for r in neighbours.nearest(table, F.col("id") % 100 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.id, r.score))
    assert sorted(got) == list(range(0, 1500, 100))
    for q, found in got.items():
        d = np.sqrt(((points.astype(float) - points[q]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(1500), d)) if i != q][:10]
        assert all(s == d[i] for i, s in found) and found == sorted(found, key=lambda x: (x[1], x[0])) and len(found) == 10
        hits += len({i for i, _ in found} & set(best))
    assert hits >= 0.9 * 150
    assert neighbours.nearest(table.limit(0), F.col("id") % 100 == 0).count() == 0


def test_archives_are_written_and_read_in_parallel(spark):
    # Made-up pages of a kilobyte each; every shard of 4 KB has its own writing task, every file its own reading one.
    pages = spark.createDataFrame([(i, f"http://x.example/{i}", f"{i:04d}" * 256) for i in range(64)], "page_id long, url string, html string")
    path = fresh_dir(spark, "warc")
    manifest = warc.write_archives(pages, path, shard_bytes=4096, file_bytes=200)
    files = manifest.select("file", F.input_file_name().alias("task")).collect()
    tasks = {}
    for file, task in files:
        tasks.setdefault(file.split("-")[1], set()).add(task)
    assert len(tasks) > 10 and len(set.union(*tasks.values())) == len(tasks)
    read = warc.read_archives(spark, path)
    assert read.select(F.spark_partition_id()).distinct().count() == len(files) > len(tasks)
    assert sorted((r.page_id, bytes(r.payload).decode()) for r in read.collect()) == [(i, f"{i:04d}" * 256) for i in range(64)]
