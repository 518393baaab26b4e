"""Write web pages as sharded WARC archives and read them back, as the data source ``warc``.

The writer gets its rows sorted by shard and page id, each page behind the note of
an earlier page with the same payload, if there is one.  So the payloads travel once, to
their shard, and not to a join as well.  It regenerates every header,
length and digest from the payload, compresses each record on its own and starts
a new file once the compressed size is reached.  Files are written under temporary names;
when all tasks are done they get their final names and are listed in a manifest, which is
all that readers follow.  A failed or repeated task thus leaves nothing that anyone reads.
The same pages give the same bytes, however Spark spreads the work.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from coverline.llm.common import attach_to_groups, stored

MANIFEST = "manifest.json"
VERSION = "WARC/1.1"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Columns of the archives as they are read.
OUTPUT_SCHEMA = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
#: Payload bytes of a shard, the work of one task, and compressed bytes of a file.
SHARD_BYTES, FILE_BYTES = 128 * 2**20, 64 * 2**20
#: Ids that the limits between shards are taken from, at most about this many.
SAMPLED_IDS = 100_000

# Record ids are UUIDs of version 8, whose free bits hold the page id, so a reference names the page itself.
_ID_FRAME = 0x636F7665726C << 80 | 8 << 76 | 2 << 62
_NO_ID = 4 << 64


def record_id(page_id: int | None) -> str:
    bits = _NO_ID if page_id is None else ((page_id >> 62) & 3) << 64 | page_id & (2**62 - 1)
    return f"<urn:uuid:{uuid.UUID(int=_ID_FRAME | bits)}>"


def page_of(record: str) -> int | None:
    bits = uuid.UUID(record.strip("<>")).int
    if bits & _NO_ID:
        return None
    value = (bits >> 64 & 3) << 62 | bits & (2**62 - 1)
    return value - 2**64 if value >= 2**63 else value


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(headers: list[tuple[str, str]], block: bytes) -> bytes:
    """One record as a gzip member of its own; the fixed time keeps the bytes the same."""
    lines = [VERSION, *(f"{name}: {value}" for name, value in headers), f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit of the page that holds the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", record_id(page_id)), ("WARC-Date", date),
               ("WARC-Target-URI", quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]~")), ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
               ("WARC-Block-Digest", f"sha1:{digest(block)}"), ("Content-Type", "application/http;msgtype=response")]
    if refers_to is not None:
        headers += [("WARC-Profile", SAME_PAYLOAD), ("WARC-Refers-To", record_id(refers_to))]
    return _record(headers, block)


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record of a decompressed archive."""
    while line := stream.readline():
        if line.strip() != VERSION.encode():
            raise ValueError(f"expected a record, found {line[:80]!r}")
        headers = {}
        while (line := stream.readline().decode().rstrip("\r\n")):
            name, _, value = line.partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('warc-record-id')} is cut off")
        yield headers, block


@dataclass
class _Written(WriterCommitMessage):
    """Files of one task: temporary name, final name, records, compressed bytes."""

    files: list[tuple[str, str, int, int]]


class _Files:
    """The archive files of one task, one open at a time."""

    def __init__(self, folder: str, file_bytes: int, date: str):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.file_bytes, self.date, self.attempt = file_bytes, date, uuid.uuid4().hex
        self.done: list[tuple[str, str, int, int]] = []
        self.stream, self.shard, self.number = None, None, 0

    def add(self, shard: int, record: bytes) -> None:
        if shard != self.shard or self.size >= self.file_bytes:
            self.close()
            self.number = self.number + 1 if shard == self.shard else 0
            self.shard, self.records, self.size = shard, 0, 0
            self.name = f"part-{shard:06d}-{self.number:04d}.warc.gz"
            self.stream = self.store.open_output_stream(f"{self.folder}/_{self.attempt}-{self.name}", compression=None)
            info = [("WARC-Type", "warcinfo"), ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, self.name)}>"), ("WARC-Date", self.date),
                    ("WARC-Filename", self.name), ("Content-Type", "application/warc-fields")]
            self._write(_record(info, b"format: WARC File Format 1.1\r\n"))
        self.records += 1
        self._write(record)

    def _write(self, record: bytes) -> None:
        self.stream.write(record)
        self.size += len(record)

    def close(self) -> None:
        if self.stream is not None:
            self.stream.close()
            self.done.append((f"_{self.attempt}-{self.name}", self.name, self.records, self.size))
            self.stream = None


class _WarcWriter(DataSourceArrowWriter):
    def __init__(self, folder: str, file_bytes: int, date: str):
        self.folder, self.file_bytes, self.date = folder, file_bytes, date

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        files, noted, notes = _Files(self.folder, self.file_bytes, self.date), None, {}
        for batch in iterator:
            for shard, page_id, url, payload, same_as, first in zip(*(column.to_pylist() for column in batch.columns)):
                if page_id != noted:
                    noted, notes = page_id, {}
                if payload is None:
                    notes[same_as] = first
                else:
                    refers_to = notes.get(hashlib.sha1(payload).hexdigest()) if notes else None
                    files.add(shard, page_record(page_id, url, payload, refers_to, self.date))
        files.close()
        return _Written(files.done)

    def commit(self, messages: list[_Written | None]) -> None:
        """Give all files their final names, then write the manifest, which makes them visible at once."""
        store, folder = fs.FileSystem.from_uri(self.folder)
        files = sorted((name, temporary, records, size) for message in messages if message for temporary, name, records, size in message.files)
        for name, temporary, _, _ in files:
            store.move(f"{folder}/{temporary}", f"{folder}/{name}")
        listed = [{"file": name, "records": records, "bytes": size} for name, _, records, size in files]
        with store.open_output_stream(f"{folder}/_{MANIFEST}") as stream:
            stream.write(json.dumps({"files": listed}, indent=1).encode())
        store.move(f"{folder}/_{MANIFEST}", f"{folder}/{MANIFEST}")

    def abort(self, messages: list[_Written | None]) -> None:
        """Remove what finished tasks have written; files of a lost task keep their temporary names and are never read."""
        store, folder = fs.FileSystem.from_uri(self.folder)
        for message in messages:
            for temporary, _, _, _ in message.files if message else []:
                store.delete_file(f"{folder}/{temporary}")


@dataclass
class _File(InputPartition):
    path: str

    def __init__(self, path: str):
        self.path = path


class _WarcReader(DataSourceReader):
    def __init__(self, folder: str, with_payload: bool):
        self.folder, self.with_payload = folder, with_payload

    def partitions(self) -> list[_File]:
        store, folder = fs.FileSystem.from_uri(self.folder)
        with store.open_input_stream(f"{folder}/{MANIFEST}") as stream:
            return [_File(entry["file"]) for entry in json.loads(stream.read())["files"]] or [_File("")]

    def read(self, partition: _File) -> Iterator[tuple]:
        if not partition.path:
            return
        store, folder = fs.FileSystem.from_uri(self.folder)
        with store.open_input_stream(f"{folder}/{partition.path}", compression=None) as stream, gzip.open(stream) as records:
            for headers, block in read_records(records):
                kind = headers["warc-type"]
                if kind not in ("response", "revisit"):
                    continue
                http, _, payload = block.partition(b"\r\n\r\n")
                declared = headers["warc-payload-digest"].removeprefix("sha1:")
                if headers["warc-block-digest"] != f"sha1:{digest(block)}" or (kind == "response" and digest(payload) != declared):
                    raise ValueError(f"record {headers['warc-record-id']} of {partition.path} doesn't match its digest")
                length = int(http.rpartition(b"Content-Length:")[2])
                target = page_of(headers["warc-refers-to"]) if kind == "revisit" else None
                yield (page_of(headers["warc-record-id"]), headers["warc-target-uri"], kind, length, declared, target,
                       payload if self.with_payload and kind == "response" else None)


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)`` after ``spark.dataSource.register(WarcSource)``.

    Options: ``payload`` (``false`` leaves payloads out when reading), ``file_bytes`` and ``date`` when writing.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return OUTPUT_SCHEMA

    def reader(self, schema) -> _WarcReader:
        return _WarcReader(self.options["path"], self.options.get("payload", "true") == "true")

    def writer(self, schema, overwrite: bool) -> _WarcWriter:
        return _WarcWriter(self.options["path"], int(self.options["file_bytes"]), self.options["date"])


def copies_of_earlier_pages(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``page_id``, payload digest ``same_as`` and the smallest page_id with that payload (``first``), where that is another page.

    Payloads under ``min_bytes`` count as copies of nothing, as do pages without an id.
    """
    text = F.coalesce(F.col("html"), F.lit(""))
    facts = stored(pages.select("page_id", F.sha1(text.cast("binary")).alias("same_as"), F.octet_length(text).alias("size")).where("page_id IS NOT NULL"), "payload-facts")
    groups = facts.where(F.col("size") >= min_bytes).groupBy("same_as").agg(F.min("page_id").alias("first"), F.count("*").alias("members")).where("members > 1")
    return attach_to_groups(facts, groups, "same_as", "members", facts.count()).where("page_id > first").select("page_id", "same_as", "first").distinct()


def in_shards(rows: DataFrame, ids: DataFrame, n_shards: int) -> DataFrame:
    """Rows behind their ``shard``, a range of page ids, sorted by page id with notes on copies first.

    The limits are quantiles of ids picked by a hash, so they depend on the ids alone.
    """
    count = ids.count()
    picked = ids.where(F.pmod(F.xxhash64("page_id"), F.lit(count // SAMPLED_IDS + 1)) == 0)
    shares = [k / n_shards for k in range(1, n_shards)]
    limits = np.array(picked.agg(F.percentile("page_id", shares)).first()[0] or [] if shares else [])

    @F.pandas_udf("int")
    def shard(page_ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(limits, page_ids.fillna(-(2**63)).to_numpy(float), "left"))

    placed = rows.select(shard("page_id").alias("shard"), "*")
    return placed.repartitionById(n_shards, F.col("shard")).sortWithinPartitions("shard", "page_id", F.col("payload").isNotNull(), "url", "payload")


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write every row of ``pages`` (``page_id`` long, ``url``, ``html``) as one record into a new folder.

    The payload is the html in UTF-8, and empty for NULL.  Of the pages that share a payload of
    at least ``min_bytes`` bytes, the one with the smallest id holds it, and the others are revisit
    records that refer to it.  ``date`` is the capture time that all records bear.
    """
    spark = pages.sparkSession
    spark.dataSource.register(WarcSource)
    total = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    whole = pages.select("page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    rows = whole.unionByName(copies_of_earlier_pages(pages, min_bytes), allowMissingColumns=True)
    in_shards(rows, pages.select("page_id"), total // shard_bytes + 1).write.format("warc").option("file_bytes", file_bytes).option("date", date).mode("append").save(folder)


def read_archives(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """The page records of the archives in ``folder``: every digest is checked, and a mismatch is an error.

    Without ``payload`` that column is NULL.
    """
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(folder)
