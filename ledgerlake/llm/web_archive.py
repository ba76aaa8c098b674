"""Web archives with dictionary compression, written and read by Spark.

An archive is a ``.warc.zst`` file: a leading skippable frame holds a
Zstandard dictionary built from the archive's own first records, and every
record follows as a frame of its own, compressed with that dictionary.  A
record can thus be read alone, and many short similar records still compress
well.

Of pages with the same payload only the one with the largest id is archived
with it; the others become revisit records that refer to it.  The ids that
match are found from digests alone, so a payload shared by a large part of
all pages never meets in one task.

Each task writes one archive under a name of its own and reports the name only
when the archive is complete, so what a lost executor leaves behind is never
read.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Magic number of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: A dictionary is built from so many records of its archive, at most.
DICTIONARY_RECORDS = 400
DICTIONARY_SAMPLE_BYTES = 4 << 20
CHUNK = 1 << 20
RECORDS_AT_ONCE = 500
READ_COLUMNS = (
    "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str, payload: bytes, refers_to: int | None) -> bytes:
    """One record; a revisit keeps the payload's digest and length only."""
    body = b"" if refers_to is not None else payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": " ".join(url.split()),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Payload-Length": str(len(payload)),
    }
    if refers_to is not None:
        headers["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    headers |= {"Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(body))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and body of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[: int(headers["Content-Length"])]


def write_archive(file, records: Iterator[bytes]) -> None:
    """Writes a dictionary frame and a frame for each record.  Too few records
    for a dictionary leave its frame empty."""
    first, size = [], 0
    for record in islice(records, DICTIONARY_RECORDS):
        first.append(record)
        size += len(record)
        if size >= DICTIONARY_SAMPLE_BYTES:
            break
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, [r[: 128 << 10] for r in first], level=3).as_bytes()
    except zstandard.ZstdError:
        dictionary = b""
    file.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
    compressor = zstandard.ZstdCompressor(
        level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    )
    for record in chain(first, records):
        file.write(compressor.compress(record))


def read_archive(file) -> Iterator[bytes]:
    """The records of an archive, one at a time."""
    magic, length = struct.unpack("<II", file.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't begin with a dictionary frame")
    dictionary = file.read(length)
    decompressor = zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    )
    rest = b""
    while rest or (rest := file.read(CHUNK)):
        frame, record = decompressor.decompressobj(), io.BytesIO()
        while True:
            record.write(frame.decompress(rest))
            if frame.eof:
                rest = frame.unused_data
                break
            if not (rest := file.read(CHUNK)):
                raise ValueError("the archive ends within a record")
        yield record.getvalue()


def revisits(payloads: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of the rows of ``page_id``,
    ``digest`` and ``size`` whose payload, of at least ``least_bytes``, a page
    with a larger id has too."""
    digests = payloads.where(F.col("size") >= least_bytes).select("page_id", "digest")
    shared = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    matched = digests.join(shared.where("n > 1"), "digest").where("page_id < refers_to")
    return matched.select("page_id", "digest", "refers_to").distinct()


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    least_bytes: int = 0,
) -> DataFrame:
    """Archives every page under ``folder``, which all executors must share,
    and returns the archives' paths as ``path``.

    A NULL page has an empty payload, a NULL url an empty one.  A page without
    an id is archived whole, under an empty id.  Nothing is written before an
    action runs, and every action writes anew.
    """
    rows = pages.select(
        F.col(id_col).alias("page_id"),
        F.coalesce(F.col(url_col), F.lit("")).alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    payloads = rows.select("page_id", "digest", F.octet_length("payload").alias("size"))
    marked = rows.join(revisits(payloads, least_bytes), ["page_id", "digest"], "left")

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            warc_record(page_id, url, payload, refers_to)
            for batch in batches
            for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns))
        )
        if (first := next(records, None)) is None:
            return
        store, at = fs.FileSystem.from_uri(folder)
        path = f"{at}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.zst"
        store.create_dir(at)
        with store.open_output_stream(path) as file:
            write_archive(file, chain([first], records))
        yield pa.RecordBatch.from_pydict({"path": [path]})

    return marked.select("page_id", "url", "payload", "refers_to").mapInArrow(archive, "path string")


def read_archives(spark: SparkSession, folder: str, paths: list[str]) -> DataFrame:
    """The records of archives: ``page_id``, ``url``, ``payload`` (empty for a
    revisit), ``payload_bytes`` and ``payload_digest`` (of the full payload),
    ``record_type`` and ``refers_to``.  A response whose payload doesn't match
    its digest is an error."""

    def number(record_id: str) -> int | None:
        digits = record_id.strip("<>").rpartition(":")[2]
        return int(digits) if digits else None

    def row(headers: dict[str, str], body: bytes) -> dict:
        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
        if headers["WARC-Type"] == "response" and payload_digest(body) != digest:
            raise ValueError(f"{headers['WARC-Record-ID']} doesn't match its digest")
        return {
            "page_id": number(headers["WARC-Record-ID"]),
            "url": headers["WARC-Target-URI"],
            "payload": body,
            "payload_bytes": int(headers["WARC-Payload-Length"]),
            "payload_digest": digest,
            "record_type": headers["WARC-Type"],
            "refers_to": number(headers.get("WARC-Refers-To", "")),
        }

    schema = to_arrow_schema(StructType.fromDDL(READ_COLUMNS))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for path in chain.from_iterable(batch.column(0).to_pylist() for batch in batches):
            with store.open_input_stream(path) as file:
                records = map(parse_record, read_archive(file))
                while some := [row(*record) for record in islice(records, RECORDS_AT_ONCE)]:
                    yield pa.RecordBatch.from_pylist(some, schema)

    files = spark.createDataFrame([(p,) for p in paths], "path string").repartition(max(1, len(paths)))
    return files.mapInArrow(read, READ_COLUMNS)
