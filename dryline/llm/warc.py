"""Write web pages as WARC archives and read them back.

The writer is deterministic: the same pages give the same files, byte for byte, on any cluster. Records are
sorted by page id and cut into shards of equally many rows; each task writes one shard and starts a new file
when the current one has reached its compressed size. Files are written under temporary names. A manifest
then records those of the tasks that succeeded, the files are moved to their final names, and the manifest is
published last, so a reader never sees a file of a lost or repeated task.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dryline.llm.storage import written
from dryline.operators.ordered import global_position

#: A file is closed once it holds this many compressed bytes.
FILE_BYTES = 1 << 30
#: Pages in a shard, unless that would make more than MAX_SHARDS of them.
SHARD_PAGES, MAX_SHARDS = 1000, 10_000
#: Pages have no time of their own, and records must name one.
DATE = "1970-01-01T00:00:00Z"
RECORD_IDS = uuid.uuid5(uuid.NAMESPACE_URL, "dryline/page")
#: Records are handed to Spark once this many bytes of payload have been read.
BATCH_BYTES = 16 << 20
MANIFEST = pa.schema([("file", pa.string()), ("temporary", pa.string()), ("n_records", pa.int64()),
                      ("n_bytes", pa.int64()), ("sha256", pa.string())])
RECORDS = pa.schema([("page_id", pa.int64()), ("record_id", pa.string()), ("record_type", pa.string()),
                     ("url", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
                     ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _base32(digest: str) -> str:
    return base64.b32encode(bytes.fromhex(digest)).decode()


def _record_id(page_id: int | None, digest: str, repeat: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(RECORD_IDS, f'{page_id}/{digest}/{repeat}')}>"


def _headed(fields: list[tuple[str, object]], first_line: str) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields if value is not None)]
    return ("\r\n".join(lines) + "\r\n\r\n").encode("utf-8", "surrogatepass")


def page_record(page_id: int | None, url: str | None, payload: bytes, digest: str, repeat: int = 0,
                refers_to: int | None = None, revisit: bool = False) -> bytes:
    """One record, uncompressed. ``digest`` is the hexadecimal SHA-1 of ``payload``.

    A revisit keeps the HTTP header, which tells the payload's size, but not the payload.
    """
    block = _headed([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))],
                    "HTTP/1.1 200 OK") + (b"" if revisit else payload)
    return _headed([
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", _record_id(page_id, digest, repeat)),
        ("WARC-Date", DATE),
        ("WARC-Target-URI", url and url.replace("\r", "%0D").replace("\n", "%0A")),
        ("WARC-Profile", REVISIT_PROFILE if revisit else None),
        ("WARC-Refers-To", _record_id(refers_to, digest, 0) if revisit else None),
        ("WARC-Payload-Digest", f"sha1:{_base32(digest)}"),
        ("WARC-Block-Digest", f"sha1:{_base32(hashlib.sha1(block).hexdigest())}"),
        ("Page-ID", page_id),
        ("Refers-To-Page-ID", refers_to),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", len(block)),
    ], "WARC/1.1") + block + b"\r\n\r\n"


def _first_ids(facts: DataFrame) -> np.ndarray:
    """The smallest page id of every shard but the first: fewer than MAX_SHARDS numbers."""
    rows = facts.count()
    size = max(SHARD_PAGES, -(-rows // MAX_SHARDS))
    if rows <= size:
        return np.zeros(0, np.int64)
    placed = global_position(facts.select("page_id", "digest"), ["page_id", "digest"], "position")
    starts = placed.where((F.col("position") % size == 1) & (F.col("position") > 1) & F.col("page_id").isNotNull())
    return np.unique(np.array([r.page_id for r in starts.select("page_id").collect()], np.int64))


class _Files:
    """The files of one shard, each closed when it is full."""

    def __init__(self, folder: str, shard: int, file_bytes: int):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.shard, self.file_bytes, self.number, self.out = shard, file_bytes, 0, None
        self.closed: list[dict] = []

    def add(self, record: bytes) -> None:
        if self.out is None:
            self.file = f"pages-{self.shard:05d}-{self.number:05d}.warc.gz"
            self.temporary = f"{uuid.uuid4().hex}-{self.file}"
            self.out = self.store.open_output_stream(f"{self.folder}/{self.temporary}", compression=None)
            self.n_records, self.n_bytes, self.digest = 0, 0, hashlib.sha256()
        packed = gzip.compress(record, 6, mtime=0)
        self.out.write(packed)
        self.digest.update(packed)
        self.n_records, self.n_bytes = self.n_records + 1, self.n_bytes + len(packed)
        if self.n_bytes >= self.file_bytes:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.out, self.number = None, self.number + 1
            self.closed.append({"file": self.file, "temporary": self.temporary, "n_records": self.n_records,
                                "n_bytes": self.n_bytes, "sha256": self.digest.hexdigest()})


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = 0, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html) and return the manifest.

    ``path`` is a new folder that all machines reach, as a local path or an address that Arrow can open. Of
    pages with the same html of at least ``min_revisit_bytes`` bytes, the one with the smallest id is written
    whole, as a response; the others are revisits that refer to it. All others are responses. A null html
    counts as empty. Of repeated rows with the same id and html, or copies of which none has an id, the one with
    the smallest url is the response. An empty table gives an archive without files.

    The table ``manifest`` under ``path`` lists name, records, bytes and SHA-256 of the archive's files.
    """
    store, folder = fs.FileSystem.from_uri(path)
    if store.get_file_info(folder).type != fs.FileType.NotFound:
        raise FileExistsError(f"{path} exists; an archive needs a new folder")
    html = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.select(F.col("page_id").cast("long").alias("page_id"), F.sha1(html).alias("digest"),
                           F.col("url").cast("string").alias("url"), html.alias("html"))
    facts = written(records.select("page_id", "digest", F.octet_length("html").alias("size")), "pages")
    first = facts.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies")
    # A revisit is announced by a row that sorts right before its page, so the pages themselves are moved once.
    revisits = facts.join(first, "digest").where("page_id is null or page_id > refers_to").select(
        "page_id", "digest", "refers_to")
    first_ids = _first_ids(facts)
    temporary = f"_temporary-{uuid.uuid4().hex}"
    store.create_dir(f"{folder}/{temporary}")

    @F.pandas_udf("int")
    def shard(page_ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(first_ids, page_ids.to_numpy(), side="right").astype(np.int32))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, page, repeat, refers_to = None, None, 0, None
        for batch in batches:
            for row in batch.to_pylist():
                files = files or _Files(f"{path}/{temporary}", row["shard"], file_bytes)
                if (row["page_id"], row["digest"]) != page:
                    page, repeat, refers_to = (row["page_id"], row["digest"]), 0, None
                if row["html"] is None:
                    refers_to = row["refers_to"]
                    continue
                again = repeat > 0 and len(row["html"]) >= min_revisit_bytes
                files.add(page_record(
                    row["page_id"], row["url"], row["html"], row["digest"], repeat,
                    row["page_id"] if again and refers_to is None else refers_to, again or refers_to is not None))
                repeat += 1
        if files:
            files.close()
            yield pa.RecordBatch.from_pylist(files.closed, MANIFEST)

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        for batch in batches:
            for row in batch.to_pylist():
                source = f"{folder}/{temporary}/{row['temporary']}"
                # A repeated task finds what it has already moved under its final name.
                if store.get_file_info(source).type == fs.FileType.File:
                    store.move(source, f"{folder}/{row['file']}")
            yield batch

    earliest = F.coalesce("page_id", F.lit(-(1 << 63)))
    ordered = (records.unionByName(revisits, allowMissingColumns=True).withColumn("shard", shard(earliest))
               .repartitionById(len(first_ids) + 1, "shard")
               .sortWithinPartitions("page_id", "digest", F.col("html").isNotNull(), "url"))
    schema = from_arrow_schema(MANIFEST)
    files = written(ordered.mapInArrow(write, schema), "archive-files")
    files.mapInArrow(publish, schema).drop("temporary").write.parquet(f"{path}/manifest")
    store.delete_dir(f"{folder}/{temporary}")
    return pages.sparkSession.read.parquet(f"{path}/manifest")


def _fields(stream: gzip.GzipFile) -> dict[str, str]:
    """The header lines up to the next empty one, by lower-case name."""
    found = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _number(text: str | None) -> int | None:
    return int(text) if text else None


def page_records(stream: gzip.GzipFile) -> Iterator[dict]:
    """The responses and revisits of an uncompressed archive, with sizes and digests of their payloads.

    A response's digest is taken from the payload as read; one that its header contradicts is an error.
    """
    while (line := stream.readline()):
        if not line.startswith(b"WARC/"):
            continue  # the empty lines between records
        head = _fields(stream)
        block = stream.read(int(head["content-length"]))
        if head["warc-type"] not in ("response", "revisit"):
            continue
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = head.get("warc-payload-digest", "").removeprefix("sha1:")
        if head["warc-type"] == "response":
            size, digest = len(payload), _base32(hashlib.sha1(payload).hexdigest())
            if stated and stated != digest:
                raise ValueError(f"{head['warc-record-id']}: the payload does not have the digest {stated}")
        else:
            lengths = [v for n, _, v in (h.partition(b":") for h in http.split(b"\r\n"))
                       if n.strip().lower() == b"content-length"]
            payload, size, digest = None, int(lengths[0]) if lengths else None, stated
        yield {"page_id": _number(head.get("page-id")), "record_id": head["warc-record-id"],
               "record_type": head["warc-type"], "url": head.get("warc-target-uri"),
               "refers_to": _number(head.get("refers-to-page-id")), "payload": payload,
               "payload_bytes": size, "payload_digest": digest}


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The page records of the archive that ``write_archive`` made in ``path``, one row each.

    ``payload`` is null for revisits; their size and digest are those of the page that they repeat.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        for batch in batches:
            for file in batch["file"].to_pylist():
                rows, size = [], 0
                with store.open_input_stream(f"{folder}/{file}", compression=None) as packed:
                    for record in page_records(gzip.GzipFile(fileobj=packed)):
                        rows.append(record)
                        size += len(record["payload"] or b"")
                        if size >= BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, RECORDS)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORDS)

    files = spark.read.parquet(f"{path}/manifest").select("file")
    return files.repartition(max(1, min(files.count(), MAX_SHARDS))).mapInArrow(read, from_arrow_schema(RECORDS))
