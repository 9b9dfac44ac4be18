"""Write pages as WARC archives and read them back.

The same pages always give the same archives.  Pages are sorted by id, and the running sum of
their sizes cuts them into shards of about equal size; each shard is one task's work, written to files that are closed once they
reach a compressed size.  A file is written under a temporary name and then renamed, and counts
only once the manifest lists it, so failed, repeated and speculative tasks leave no trace in
what readers see.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenastat.session import checkpoint_root, scratch_path

SHARD_BYTES = 32 << 20
FILE_BYTES = 16 << 20
REVISIT_BYTES = 1000
FILES_PER_TASK = 4  # archives that one task reads
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def _open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder as Spark names it, and the folder's path there."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def _first_ids(pages: DataFrame, shard_bytes: int) -> list[float]:
    """The least page id of each shard but the first: one number for every ``shard_bytes`` of pages.

    Sizes are summed up in the order of the ids: within sorted partitions, then over them.
    """
    checkpoint_root(pages.sparkSession)
    sizes = pages.filter("page_id IS NOT NULL").groupBy("page_id").agg(F.sum(F.col("payload_bytes") + 500).alias("size"))
    ranged = sizes.repartitionByRange("page_id").withColumn("part", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each partition
    before = ranged.groupBy("part").agg(F.sum("size").alias("size")).select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("part").orderBy("page_id").rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    shards = ranged.join(F.broadcast(before), "part").select("page_id", F.floor(total / shard_bytes).alias("shard"))
    return sorted({float(r[0]) for r in shards.groupBy("shard").agg(F.min("page_id")).drop("shard").collect()})[1:]


def _in_shards(records: DataFrame, starts: list[float]) -> DataFrame:
    """Records with their shard, each whole in one partition and in order; pages without an id come first."""
    infinity = float("inf")
    splits = [-infinity, *(starts or [0.0]), infinity]
    buckets = Bucketizer(splits=splits, inputCol="place", outputCol="bucket")
    placed = buckets.transform(records.withColumn("place", F.coalesce(F.col("page_id").cast("double"), F.lit(-infinity))))
    placed = placed.withColumn("shard", F.col("bucket").cast("int")).drop("place", "bucket")
    order = ("shard", "page_id", "payload_digest", "payload_bytes", "url")
    return placed.repartitionByRange(len(starts) + 1, "shard").sortWithinPartitions(*order)


def _record(page: dict, date: str) -> bytes:
    """One gzip member: WARC headers, HTTP headers and, unless it is a revisit, the payload."""
    payload = page["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n".encode()
    block = http if page["refers_to"] is not None else http + payload
    name = lambda page_id: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}').urn}>"
    fields = [
        ("WARC-Type", "response" if page["refers_to"] is None else "revisit"),
        ("WARC-Record-ID", name(page["page_id"])),
        ("WARC-Date", date),
        ("WARC-Target-URI", page["url"] and "".join(c if c > " " else f"%{ord(c):02X}" for c in page["url"])),
        ("WARC-Payload-Digest", f"sha1:{page['payload_digest']}"),
        ("WARC-Block-Digest", f"sha1:{hashlib.sha1(block).hexdigest()}"),
        ("Page-ID", page["page_id"]),
        ("WARC-Refers-To", page["refers_to"] is not None and name(page["refers_to"]) or None),
        ("Refers-To-Page-ID", page["refers_to"]),
        ("WARC-Profile", _PROFILE if page["refers_to"] is not None else None),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None) + "\r\n"
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _write_files(folder: str, date: str, file_bytes: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open_store(folder)
        done, shard, number, out, known = [], None, 0, None, ()

        def close():
            if out is not None:
                stream, temporary, final, size, records = out
                stream.close()
                store.move(temporary, f"{root}/{final}")
                done.append((final, size, records))

        for batch in batches:
            for page in batch.to_pylist():
                same = (page["page_id"], page["payload_digest"])
                if page["payload_bytes"] is None:
                    known = (same, page["refers_to"])
                    continue
                if known and known[0] == same:
                    page["refers_to"] = known[1]
                if page["shard"] != shard or out[3] >= file_bytes:
                    close()
                    number = number + 1 if page["shard"] == shard else 0
                    shard = page["shard"]
                    final = f"pages-{shard:06d}-{number:04d}.warc.gz"
                    temporary = f"{root}/_temporary-{uuid.uuid4().hex}-{final}"
                    out = [store.open_output_stream(temporary, compression=None), temporary, final, 0, 0]
                data = _record(page, date)
                out[0].write(data)
                out[3] += len(data)
                out[4] += 1
        close()
        yield pa.record_batch([pa.array([x[i] for x in done], t) for i, t in enumerate((pa.string(), pa.int64(), pa.int64()))], names=["file", "bytes", "records"])

    return write


def write_warc(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> None:
    """Write (page_id, url, html) rows to a new folder that all executors can write to.

    Every row becomes a record: a response with its html in UTF-8, or, where a page with a larger
    id has the same payload of REVISIT_BYTES or more, a revisit that refers to the largest such
    id.  Null html is an empty payload and a null url is left out.  Repeated rows are repeated
    records.  Extra columns are ignored.  An empty table gives an empty manifest.
    """
    store, root = _open_store(folder)
    store.create_dir(root, recursive=True)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")).select(
        "*",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        F.lit(None).cast("long").alias("refers_to"),
    )
    copies = pages.filter(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("payload_digest").agg(
        F.max("page_id").alias("last"), F.count("*").alias("copies")
    )
    revisits = (
        pages.select("page_id", "payload_digest")
        .join(copies.filter("copies > 1"), "payload_digest")
        .filter("page_id < last")
        .select("page_id", "payload_digest", F.col("last").alias("refers_to"))
        .distinct()
    )
    # Rows that say what a page refers to are sorted in before it, which spares joining payloads.
    records = pages.unionByName(revisits, allowMissingColumns=True)
    ordered = _in_shards(records, _first_ids(pages, shard_bytes))
    manifest = ordered.mapInArrow(_write_files(folder, date, file_bytes), "file string, bytes long, records long")
    manifest.write.parquet(f"{folder}/manifest")


def _records(stream) -> Iterator[tuple]:
    """(headers, http headers, payload) of every record of an archive."""
    with gzip.open(stream) as lines:
        while line := lines.readline():
            if not line.startswith(b"WARC/"):
                continue
            head = _headers(lines)
            block = lines.read(int(head["content-length"]))
            http, _, payload = block.partition(b"\r\n\r\n")
            yield head, dict(x.lower().split(": ", 1) for x in http.decode().split("\r\n")[1:]), payload


def _headers(lines) -> dict[str, str]:
    out = {}
    while (line := lines.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode().rstrip("\r\n").partition(": ")
        out[name.lower()] = value
    return out


def read_warc(spark: SparkSession, folder: str, with_html: bool = True) -> DataFrame:
    """The records of all files in a folder's manifest, with their digests checked.

    payload_bytes and payload_digest are those of the full payload, for revisits too; html is
    null for revisits.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open_store(folder)
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()][: 6 + with_html]
        pack = lambda rows: pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)], names=names)
        for batch in batches:
            for file in batch["file"].to_pylist():
                rows, size = [], 0
                with store.open_input_stream(f"{root}/{file}", compression=None) as stream:
                    for head, http, payload in _records(stream):
                        digest = head["warc-payload-digest"].removeprefix("sha1:")
                        whole = head["warc-type"] == "response"
                        if whole and hashlib.sha1(payload).hexdigest() != digest:
                            raise ValueError(f"{file}: the payload of {head['warc-record-id']} doesn't fit its digest")
                        number = lambda name: int(head[name]) if name in head else None
                        row = (number("page-id"), head.get("warc-target-uri"), head["warc-type"], number("refers-to-page-id"), int(http["content-length"]), digest)
                        rows.append((*row, payload.decode() if whole else None))
                        size += len(payload) * with_html + 200
                        if size > 4 << 20:
                            yield pack(rows)
                            rows, size = [], 0
                yield pack(rows)

    schema = _RECORD + (", html string" if with_html else "")
    names = [x.split()[0] for x in schema.split(", ")]
    files = spark.read.parquet(f"{folder}/manifest").select("file")
    return files.repartition(files.count() // FILES_PER_TASK + 1).mapInArrow(read, schema)


def archived_page_report(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages in a new folder and list the records that the archives hold."""
    folder = scratch_path(spark, "warc")
    write_warc(spark.read.parquet(f"{base}/pages.parquet"), folder)
    return read_warc(spark, folder, with_html=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
