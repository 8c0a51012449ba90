"""Sharded WARC archives: a writer that gives the same files for the same records, and a reader.

Records are sorted by id over all files.  The ranges of ids follow from exact
counts alone, so they don't depend on how the records are dealt out.  A range
starts a new file when the compressed size reaches a limit, and a file gets
its final name only when it is complete.  The manifest is written last, by Spark; files
that it doesn't list, such as those of a lost task, don't count.  Payloads that
occur again are stored once and referred to by revisit records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.ranking import ranked
from viewpulse.session import run_folder
from viewpulse.sources.sinks import write_table

ROLL_BYTES = 1 << 30
RANGE_BYTES, MOST_RANGES = 16 << 20, 10_000  # payload bytes of a range of ids, until there are too many ranges
REVISIT_BYTES = 1000  # smaller payloads are stored each time
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "record_id long, record_type string, url string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _record(record_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One archive record; a revisit keeps the response's headers but not its body."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": f"<urn:record:{'' if record_id is None else record_id}>", "WARC-Date": date,
              "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()}
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Refers-To": f"<urn:record:{refers_to}>", "WARC-Profile": _PROFILE}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


class _Shards:
    """The files of one range of ids."""

    def __init__(self, folder: str, part: int, roll_bytes: int):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.part, self.roll_bytes, self.out, self.done = part, roll_bytes, None, []

    def add(self, record: bytes) -> None:
        if self.out is None:
            self.name = f"records-{self.part:06d}-{len(self.done):04d}.warc.gz"
            self.unfinished = f"{self.folder}/{self.name}.{uuid.uuid4().hex}.tmp"
            self.out, self.size, self.records = self.store.open_output_stream(self.unfinished, compression=None), 0, 0
        packer = zlib.compressobj(6, wbits=31)  # a member of its own per record, without a time stamp
        packed = packer.compress(record) + packer.flush()
        self.out.write(packed)
        self.size, self.records = self.size + len(packed), self.records + 1
        if self.size >= self.roll_bytes:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.store.move(self.unfinished, f"{self.folder}/{self.name}")
            self.done.append({"file": self.name, "records": self.records, "bytes": self.size})
            self.out = None


def _revisits(records: DataFrame, least: int) -> DataFrame:
    """Rows (record_id, digest, refers_to) of the records whose payload a record with a larger id has too."""
    large = records.where(F.col("record_id").isNotNull() & (F.octet_length("payload") >= least)).select(
        "record_id", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("size"))
    stored = large.groupBy("digest").agg(F.max("record_id").alias("refers_to"), F.max("size").alias("size"), F.count("*").alias("n"))
    # The size is a second key so that both sides are shuffled for the join and Spark can split a payload with many copies.
    return large.join(stored.where("n > 1"), ["digest", "size"]).where("record_id < refers_to").select(
        "record_id", "digest", "refers_to").distinct()


def _first_ids(records: DataFrame, range_bytes: int) -> np.ndarray:
    """The ids at which ranges begin: every so many records in the order of all ids, from 1 to ``MOST_RANGES`` ranges."""
    known = records.where("record_id is not null").select(F.lit(0).alias("all"), "record_id", F.octet_length("payload").alias("size"))
    n, size = known.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = max(1, min(MOST_RANGES, n, -(-size // range_bytes)))
    places = ranked(known.select("all", "record_id"), "all", ["record_id"], f"{run_folder(records.sparkSession, 'record-ids')}/ids")
    firsts = places.where(F.expr(f"rank % {max(1, -(-n // ranges))} = 0")).select("record_id").distinct().collect()
    return np.sort(np.array([r["record_id"] for r in firsts], dtype=np.int64))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   date: str = "2024-01-01T00:00:00Z", roll_bytes: int = ROLL_BYTES, revisit_bytes: int = REVISIT_BYTES,
                   range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Write one record per row to ``folder``, a new folder that all executors reach; returns the manifest.

    The manifest has a row (file, records, bytes) per archive and is kept in
    ``<folder>/_manifest``.  Text payloads are written in UTF-8, null as
    empty.  Of equal payloads of ``revisit_bytes`` or more, the record with
    the largest id holds the body; records without an id hold their own and
    are spread over the ranges by their content.  The same records give the
    same files.
    """
    records = pages.select(F.col(id_col).cast("long").alias("record_id"), F.col(url_col).cast("string").alias("url"),
                           F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    marks = _revisits(records, revisit_bytes)
    firsts = _first_ids(records, range_bytes)

    @F.arrow_udf("int")
    def range_of(record_id: pa.Array, other: pa.Array) -> pa.Array:
        ids, other = record_id.fill_null(0).to_numpy(), other.to_numpy()
        found = np.maximum(np.searchsorted(firsts, ids, side="right") - 1, 0)
        return pa.array(np.where(record_id.is_null().to_numpy(zero_copy_only=False), other % max(1, len(firsts)), found).astype(np.int32))

    # A revisit mark sorts just before the record it belongs to, so the payloads are shuffled once.
    both = (records.unionByName(marks, allowMissingColumns=True)
            .withColumn("other", F.when(F.col("record_id").isNull(), F.crc32(F.col("payload"))).otherwise(0))
            .withColumn("range", range_of("record_id", "other")).drop("other")
            .repartitionByRange("range").sortWithinPartitions("range", "record_id", F.desc_nulls_last("digest"), "url", "payload"))
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, shards, marked, revisits = [], None, None, {}
        for batch in batches:
            for record_id, url, payload, digest, refers_to, part in zip(*(column for column in batch.columns)):
                record_id, part = record_id.as_py(), part.as_py()
                if shards is None or shards.part != part:
                    if shards is not None:
                        shards.close()
                        done += shards.done
                    shards, marked, revisits = _Shards(folder, part, roll_bytes), None, {}
                if record_id != marked:
                    marked, revisits = record_id, {}
                if digest.is_valid:
                    revisits[digest.as_py()] = refers_to.as_py()
                    continue
                payload = payload.as_py()
                same = revisits.get(hashlib.sha256(payload).hexdigest()) if revisits else None
                shards.add(_record(record_id, url.as_py(), payload, same, date))
        if shards is not None:
            shards.close()
            done += shards.done
        yield pa.RecordBatch.from_pylist(done, pa.schema({"file": pa.string(), "records": pa.int64(), "bytes": pa.int64()}))

    write_table(both.mapInArrow(write, "file string, records long, bytes long"), f"{folder}/_manifest")
    return pages.sparkSession.read.parquet(f"{folder}/_manifest")


def _read(stream: gzip.GzipFile) -> Iterator[tuple]:
    def headers() -> dict[str, str]:
        lines = iter(lambda: stream.readline().rstrip(b"\r\n").decode(), "")
        return {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}

    def number(urn: str | None) -> int | None:
        digits = (urn or "")[len("<urn:record:"):-1]
        return int(digits) if digits else None

    while stream.readline():  # the version line
        record = headers()
        start = stream.tell()
        stream.readline()
        size = int(headers()["content-length"])
        body = stream.read(int(record["content-length"]) - (stream.tell() - start))
        digest = base64.b32decode(record["warc-payload-digest"].removeprefix("sha1:"))
        if record["warc-type"] == "response" and (len(body) != size or hashlib.sha1(body).digest() != digest):
            raise ValueError(f"damaged record {record['warc-record-id']}")
        stream.read(4)
        yield (number(record["warc-record-id"]), record["warc-type"], record.get("warc-target-uri"),
               number(record.get("warc-refers-to")), size, digest.hex(), body)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in the manifest of ``folder``, their digests checked.

    A revisit has the size and digest of the payload it refers to, but an
    empty body.  Without ``payloads`` all bodies come back null.
    """
    manifest = spark.read.parquet(f"{folder}/_manifest").select("file")
    schema = pa.schema({"record_id": pa.int64(), "record_type": pa.string(), "url": pa.string(), "refers_to": pa.int64(),
                        "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary()})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            with store.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                rows, held = [], 0
                for row in _read(stream):
                    rows.append(row if payloads else (*row[:-1], None))
                    held += 200 + (len(row[-1]) if payloads else 0)
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return manifest.repartition(max(1, manifest.count())).mapInArrow(read, _RECORD)
