"""Writing pages as WARC archives, the same files on every run, and reading them back.

Records are ordered by page id and cut into shards at fixed amounts of payload. Each shard rolls
its files by compressed size. A file is written under a temporary name and renamed when complete;
the manifest, written last, lists the files that count. A repeated payload is stored once and
otherwise referred to."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightwx.llm.common import read_table, running_total
from flightwx.sources.tables import fresh_dir, prepare_session

#: Payload bytes of a shard, and compressed bytes at which a file is closed: a shard fills several files.
SHARD_BYTES, FILE_BYTES = 256 << 20, 32 << 20
#: Most tasks among which the files are shared out for reading.
READERS = 50_000
DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAYLOAD_TYPE = "text/html; charset=UTF-8"


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system's scheme, which tasks need to open it."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(p).toString()


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_name(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


def warc_record(page_id, url, payload: bytes, digest: str, first, date: str) -> bytes:
    """One gzip member. ``first``: the page whose response has the same payload, if not this one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: {PAYLOAD_TYPE}\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    head = [("WARC-Type", "response" if first is None else "revisit"), ("WARC-Record-ID", record_name(page_id, digest)), ("WARC-Date", date)]
    if url is not None:
        head.append(("WARC-Target-URI", "".join(c if c > " " else f"%{ord(c):02X}" for c in url)))
    if first is not None:
        head += [("WARC-Profile", PROFILE), ("WARC-Refers-To", record_name(first, digest))]
    head += [("WARC-Payload-Digest", f"sha1:{digest}"), ("WARC-Block-Digest", f"sha1:{digest_of(block)}"),
             ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    raw = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head) + "\r\n"
    gz = zlib.compressobj(6, zlib.DEFLATED, 31)
    return gz.compress(raw.encode() + block + b"\r\n\r\n") + gz.flush()


def _write_shards(root: str, file_bytes: int, date: str):
    """Rows come sorted by shard, page, payload digest and kind: a notice that a page repeats
    another's payload stands before the page itself."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(root)
        shard = out = name = temp = notice = None
        number = written = records = 0
        total = hashlib.sha256()

        def close() -> pa.RecordBatch:
            out.close()
            if store.get_file_info(name).type == fs.FileType.NotFound:
                store.move(temp, name)
            else:  # an earlier attempt of this task finished the same file
                store.delete_file(temp)
            return pa.RecordBatch.from_pydict({"file": [name.rpartition("/")[2]], "records": [records], "bytes": [written], "sha256": [total.hexdigest()]})

        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("shard", "kind", "page_id", "digest", "url", "payload", "first")), strict=True):
                s, kind, page, digest, url, payload, first = (x.as_py() for x in row)
                if kind == 0:
                    notice = (page, digest, first)
                    continue
                if out and (s != shard or written >= file_bytes):
                    yield close()
                    number, out = (number + 1 if s == shard else 0), None
                if not out:
                    shard, written, records, total = s, 0, 0, hashlib.sha256()
                    name = f"{folder}/pages-{s:06d}-{number:04d}.warc.gz"
                    temp = f"{name}.{uuid.uuid4().hex}.tmp"
                    out = store.open_output_stream(temp)
                data = warc_record(page, url, payload, digest, notice[2] if notice and notice[:2] == (page, digest) else None, date)
                out.write(data)
                total.update(data)
                written, records = written + len(data), records + 1
        if out:
            yield close()

    return write


def write_archives(pages: DataFrame, path: str, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES,
                   least_revisit: int = 0, date: str = DATE) -> DataFrame:
    """Writes ``page_id``, ``url`` and ``html`` of every row to a new folder and returns the manifest.

    Of pages with the same payload of at least ``least_revisit`` bytes, those with the smallest id
    are responses and the others revisits. Null html is an empty payload; a page without an id is
    a response. Repeated rows are each written. An empty table gives no files and an empty manifest."""
    spark = pages.sparkSession
    root = qualified(spark, path)
    store, folder = fs.FileSystem.from_uri(root)
    store.create_dir(folder)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    ids = pages.select("page_id", F.sha1(payload).alias("sha1"), F.octet_length(payload).alias("bytes"))
    placed = running_total(ids, "page_id", F.col("bytes") + 1, "total")
    starts = placed.groupBy(F.floor(F.col("total") / shard_bytes).alias("s")).agg(F.min("page_id").alias("id")).where("id is not null")
    starts = np.array(sorted(r["id"] for r in starts.collect())[1:], np.int64)  # one for each shard_bytes of data

    @F.arrow_udf("int")
    def shard_of(page_ids: pa.Array) -> pa.Array:
        found = np.searchsorted(starts, page_ids.fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False), side="right")
        return pa.array(found.astype(np.int32))

    @F.arrow_udf("string")
    def base32(digests: pa.Array) -> pa.Array:
        return pa.array([base64.b32encode(bytes.fromhex(x.as_py())).decode() for x in digests])

    firsts = placed.where(F.col("bytes") >= least_revisit).groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    notices = (placed.join(firsts, "sha1").where("page_id > first").select("page_id", "sha1", "first").distinct()
               .select("page_id", F.lit(0).alias("kind"), "sha1", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"), "first"))
    rows = pages.select("page_id", F.lit(1).alias("kind"), F.sha1(payload).alias("sha1"), "url", payload.alias("payload"), F.lit(None).cast("long").alias("first"))
    (notices.unionByName(rows).withColumn("shard", shard_of(F.col("page_id").cast("long"))).withColumn("digest", base32("sha1")).drop("sha1")
     .repartitionById(len(starts) + 1, "shard").sortWithinPartitions("shard", F.col("page_id").asc_nulls_last(), "digest", "kind", "url")
     .mapInArrow(_write_shards(root, file_bytes, date), "file string, records long, bytes long, sha256 string")
     .write.parquet(f"{root}/manifest"))
    return spark.read.schema("file string, records long, bytes long, sha256 string").parquet(f"{root}/manifest")


def records_in(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a file, one gzip member after the other."""
    raw, pending = b"", b""
    gz = zlib.decompressobj(31)
    while True:
        data = pending or stream.read(1 << 20)
        if not data:
            break
        raw += gz.decompress(data)
        pending = gz.unused_data
        if gz.eof:
            head, _, rest = raw.partition(b"\r\n\r\n")
            headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield headers, rest[:int(headers["Content-Length"])]
            raw, gz = b"", zlib.decompressobj(31)
    if raw:
        raise ValueError("the archive ends within a record")


def _read_files(root: str, payloads: bool):
    def page_of(name: str) -> int | None:
        page = name.split(":")[2]
        return int(page) if page else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(root)
        for batch in batches:
            for file in batch.column("file").to_pylist():
                rows: list[tuple] = []
                size = 0
                with store.open_input_stream(f"{folder}/{file}", compression=None) as stream:
                    for h, block in records_in(stream):
                        if digest_of(block) != h["WARC-Block-Digest"].removeprefix("sha1:"):
                            raise ValueError(f"a record of {file} is damaged: {h['WARC-Record-ID']}")
                        http, _, payload = block.partition(b"\r\n\r\n")
                        refers = h.get("WARC-Refers-To")
                        rows.append((page_of(h["WARC-Record-ID"]), h.get("WARC-Target-URI"), h["WARC-Type"], int(http.rpartition(b": ")[2]),
                                     h["WARC-Payload-Digest"].removeprefix("sha1:"), refers and page_of(refers), payload if payloads and not refers else None))
                        size += len(payload) if payloads else 0
                        if len(rows) == 10_000 or size > 16 << 20:
                            yield table(rows)
                            rows, size = [], 0
                if rows:
                    yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "payload_bytes": pa.int64(),
                 "payload_digest": pa.string(), "refers_to": pa.int64(), "payload": pa.binary()}
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds.values(), strict=True)], list(kinds))

    return read


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the files that the manifest lists; digests are checked. Revisits have
    no ``payload``, and with ``payloads`` off no row has."""
    root = qualified(spark, path)
    files = spark.read.schema("file string").parquet(f"{root}/manifest")
    # The names, one for each FILE_BYTES or so, are numbered in one task and dealt out evenly.
    tasks = max(1, min(files.count(), READERS))
    dealt = files.withColumn("task", (F.row_number().over(Window.orderBy("file")) - 1) % tasks)
    return dealt.repartitionById(tasks, "task").mapInArrow(
        _read_files(root, payloads), "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary")


def archived_pages(spark, root):
    """Writes all pages to archives in the shared folder, reads them back, and returns how each
    page is stored."""
    path = fresh_dir(prepare_session(spark), "warc")
    write_archives(read_table(spark, root, "pages"), path)
    return read_archives(spark, path, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
