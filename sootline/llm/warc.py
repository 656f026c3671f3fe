"""Writing web pages as WARC archives that come out the same in every run, and reading them back."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from .files import PendingFile, new_folder, open_folder, read_manifest, settled
from .shards import range_shards

MANIFEST = "file string, records long, bytes long, sha256 string"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def mark_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Adds each payload's size and digest, and for a repeated payload the page that keeps it.

    Among equal payloads of at least ``min_bytes``, the largest ``page_id`` keeps the content
    (every row of it, if the id repeats); the others refer to it and carry none. Only sizes and
    digests are grouped; the list of repeated digests is written first, so that Spark knows its
    size and broadcasts it only if it is small.
    """
    rows = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")
    ).withColumns({"payload_bytes": F.octet_length("html").cast("long"), "payload_digest": F.sha1("html")})
    large = rows.where(F.col("payload_bytes") >= min_bytes)
    repeated = large.groupBy("payload_digest").agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1").drop("n")
    joined = rows.join(settled(repeated, "repeated_payloads"), "payload_digest", "left")
    refers = F.when((F.col("payload_bytes") >= min_bytes) & ~F.col("page_id").eqNullSafe(F.col("keeper")), F.col("keeper"))
    marked = joined.withColumn("refers_to", refers).drop("keeper")
    return marked.withColumn("html", F.when(F.col("refers_to").isNull(), F.col("html")))


def record(page_id: int | None, url: str | None, html: str | None, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """One gzip member holding a response, or a revisit without its payload."""
    base32 = base64.b32encode(bytes.fromhex(digest)).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block += (html or "").encode()
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    kind = "response" if refers_to is None else "revisit"
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}:{digest}>", f"WARC-Date: {date}", f"WARC-Target-URI: {uri}",
        f"WARC-Payload-Digest: sha1:{base32}", f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}:{digest}>"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_warc(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z", file_bytes: int = 1 << 30, shard_bytes: int = 32 << 20) -> None:
    """Writes one record per row of ``pages`` (page_id, url, html) to gzipped WARC files in ``folder``.

    Records are sorted by ``page_id`` over all files, headers and digests are made anew, and a
    file ends when it has ``file_bytes`` after compression. Shards, order, headers and dates
    depend on the rows alone, so a rerun writes the same bytes. Files get their names when
    complete, and only those listed in ``<folder>/manifest`` count. A null page is an empty
    payload, a null url becomes ``about:blank``, null ids come first; an empty table gives a
    manifest without rows.
    """
    marked = mark_revisits(pages)
    shard, n = range_shards(pages, "page_id", F.octet_length("html"), shard_bytes)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, records, number, current, digest = None, 0, 0, None, hashlib.sha256()

        def close() -> pa.RecordBatch:
            file.commit()
            return pa.RecordBatch.from_pylist([{"file": file.final.rsplit("/", 1)[1], "records": records, "bytes": file.size, "sha256": digest.hexdigest()}])

        for batch in batches:
            for row in batch.to_pylist():
                at = row.pop("shard")
                if file and (at != current or file.size >= file_bytes):
                    yield close()
                    file, records, number, digest = None, 0, number + 1 if at == current else 0, hashlib.sha256()
                if not file:
                    file, current = PendingFile(folder, f"{at:06d}-{number:04d}.warc.gz"), at
                data = record(*row.values(), date)
                file.write(data)
                digest.update(data)
                records += 1
        if file:
            yield close()

    columns = ["page_id", "url", "html", "payload_bytes", "payload_digest", "refers_to", "shard"]
    sharded = marked.withColumn("shard", shard).select(columns).repartitionById(n, F.col("shard"))
    sharded.sortWithinPartitions("shard", "page_id", "url", "payload_digest").mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")


def records(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an open WARC file, one in memory at a time."""
    with gzip.GzipFile(fileobj=file) as stream:
        while stream.readline():
            headers = {}
            while (line := stream.readline().rstrip(b"\r\n")):
                name, _, value = line.decode().partition(": ")
                headers[name] = value
            yield headers, stream.read(int(headers["Content-Length"]))
            stream.read(4)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of a folder's archives; a payload that differs from its digest is an error."""
    files = [(r.file,) for r in read_manifest(spark, folder)]

    def page(uri: str) -> int | None:
        text = uri.split(":")[2]
        return None if text == "None" else int(text)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = open_folder(folder)
        for name in (x for batch in batches for x in batch["file"].to_pylist()):
            rows = []
            with fs.open_input_stream(f"{base}/{name}", compression=None, buffer_size=1 << 20) as file:
                for headers, block in records(file):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    digest = base64.b32decode(headers["WARC-Payload-Digest"][5:]).hex()
                    size, kind = int(re.search(rb"Content-Length: (\d+)", head)[1]), headers["WARC-Type"]
                    if kind == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
                        raise ValueError(f"{name}: a payload does not match its digest")
                    refers = headers.get("WARC-Refers-To")
                    rows.append((page(headers["WARC-Record-ID"]), size, digest, kind, page(refers) if refers else None))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()])], ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return spark.createDataFrame(files, "file string").repartition(max(1, len(files))).mapInArrow(read, RECORDS)


def warc_summary(pages: DataFrame) -> DataFrame:
    """Writes ``pages`` as WARC archives in the shared folder and reads every record back."""
    folder = new_folder(pages.sparkSession, "warc")
    write_warc(pages, folder)
    return read_warc(pages.sparkSession, folder)
