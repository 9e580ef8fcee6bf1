"""Web pages in WARC archives, found again through a two-level capture index.

Archives hold one compressed record per page, so a record can be read alone by
its place. The index lists all captures by reversed host and path, in sorted
compressed blocks. Each of its parts has a sparse directory with the first entry
of every block: a look-up searches the parts, then a directory, reads one block,
searches it, and knows the place of the record.

Tasks write files under names of their own, and an archive counts only when the
index names it: one that a lost task left behind is never read. The folder must
be on storage that all machines share.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablero.llm.storage import settled
from tablero.session import qualified

BLOCK_ENTRIES = 3_000
LEAST_SHARED_BYTES = 100
BATCH_BYTES = 32 << 20
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"

_GZIP = 31
_PRINTABLE = "".join(map(chr, range(33, 127)))


def url_key(url: Column) -> Column:
    """Reversed host, then path and query: ``https://www.example.org/a?b`` gives ``org,example,www)/a?b``.

    The host is in lower case, fragments are cut, and white space counts as ``%20``.
    """
    clean = F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20]", "%20")
    host = F.lower(F.regexp_extract(clean, r"^[^:/?#]+://([^/?#]*)", 1))
    path = F.regexp_extract(clean, r"^(?:[^:/?#]+://[^/?#]*)?([^#]*)", 1)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path)


def _entry(url: Column, page_id: Column) -> Column:
    return F.concat(url_key(url), F.lit(" "), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(" "))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``page_id``, ``url`` and ``html`` of every row as a WARC record, and the index of all records.

    Of pages with one payload of 100 bytes or more, those with the smallest
    page_id are stored in full (``response``); the others only refer to it
    (``revisit``). Smaller payloads and rows without a page_id are always stored.
    NULL html is an empty payload.
    """
    where = qualified(pages.sparkSession, folder)
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("html"), F.octet_length(payload).alias("size"), F.sha2(payload, 256).alias("digest"))
    shared = rows.where(F.col("size") >= LEAST_SHARED_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    met = rows.join(shared.where("n > 1").drop("n"), "digest", "left")
    refers = F.when(F.col("page_id") > F.col("first"), F.col("first"))
    records = met.select(
        F.col("page_id").cast("long"), "url", F.when(refers.isNull(), F.col("html")).alias("html"), F.col("size").cast("long"), "digest",
        refers.cast("long").alias("refers_to"), _entry(F.col("url"), F.col("page_id")).alias("entry"),
    )
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(where)
        name, end = f"{uuid.uuid4().hex}.warc.gz", 0
        files.create_dir(f"{root}/archives")
        with files.open_output_stream(f"{root}/archives/{name}", compression=None) as archive:
            for batch in batches:
                places = []
                for row in batch.to_pylist():
                    data = _compressed(_record(row, date))
                    archive.write(data)
                    places.append((row["entry"], name, end, len(data)))
                    end += len(data)
                yield pa.RecordBatch.from_pylist([dict(zip(_PLACE.names, place)) for place in places], _PLACE)

    _write_index(settled(records.mapInArrow(archived, "entry string, archive string, start long, length long")), where)


_PLACE = pa.schema([("entry", pa.string()), ("archive", pa.string()), ("start", pa.int64()), ("length", pa.int64())])


def _compressed(data: bytes) -> bytes:
    packer = zlib.compressobj(wbits=_GZIP)
    return packer.compress(data) + packer.flush()


def _record(row: dict, date: str) -> bytes:
    """One record: its own header, the server's header, and the payload unless it is a revisit."""
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n".encode()
    block = answer + (row["html"] or "").encode()
    page = "" if row["page_id"] is None else row["page_id"]
    fields = {"WARC-Type": "response", "WARC-Record-ID": f"<urn:page:{page}>", "WARC-Date": date}
    if row["url"] is not None:
        fields["WARC-Target-URI"] = quote(row["url"], safe=_PRINTABLE)
    fields["WARC-Payload-Digest"] = f"sha256:{row['digest']}"
    if row["refers_to"] is not None:
        fields["WARC-Type"] = "revisit"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{row['refers_to']}>"
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _write_index(places: DataFrame, where: str) -> None:
    """Sort all entries into parts of compressed blocks; the table ``parts`` has the first entry of each part."""

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(where)
        name, directory, end = uuid.uuid4().hex, [], 0
        files.create_dir(f"{root}/index")
        with files.open_output_stream(f"{root}/index/{name}.blocks", compression=None) as blocks:
            for entries in _chunks(batches, BLOCK_ENTRIES):
                data = _compressed(json.dumps(entries).encode())
                blocks.write(data)
                directory.append((entries[0][0], end, len(data)))
                end += len(data)
        with files.open_output_stream(f"{root}/index/{name}.directory", compression=None) as sparse:
            sparse.write(json.dumps(directory).encode())
        if directory:
            yield pa.RecordBatch.from_pydict({"first": [directory[0][0]], "part": [name]})

    sorted_places = places.repartitionByRange("entry").sortWithinPartitions("entry", "archive", "start")
    sorted_places.mapInArrow(indexed, "first string, part string").write.parquet(f"{where}/parts")


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[tuple]]:
    waiting: list[tuple] = []
    for batch in batches:
        waiting += zip(*(column.to_pylist() for column in batch.columns))
        while len(waiting) >= size:
            yield waiting[:size]
            waiting = waiting[size:]
    if waiting:
        yield waiting


def find_captures(wanted: DataFrame, folder: str) -> DataFrame:
    """The places (``archive``, ``start``, ``length``) of the wanted pages, from the index.

    With a column ``page_id``, ``wanted`` names single captures by ``url`` and
    page_id; without, each ``url`` stands for all its captures. Repeated rows
    count once; unknown ones give no row.
    """
    spark = wanted.sparkSession
    where = qualified(spark, folder)
    if "page_id" in wanted.columns:
        sought = wanted.select(_entry(F.col("url"), F.col("page_id")).alias("sought"))
    else:
        sought = wanted.select(F.concat(url_key(F.col("url")), F.lit(" ")).alias("sought"))
    parts = sorted(map(tuple, spark.read.parquet(f"{where}/parts").collect()))  # one row per task that wrote the index

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _Index(where, parts)
        for batch in batches:
            for prefix in batch.column(0).to_pylist():
                for entries in index.starting_with(prefix):
                    yield pa.RecordBatch.from_pylist([dict(zip(_PLACE.names[1:], entry[1:])) for entry in entries], pa.schema(list(_PLACE)[1:]))

    ordered = sought.distinct().repartitionByRange("sought").sortWithinPartitions("sought")
    return ordered.mapInArrow(found, "archive string, start long, length long")


class _Index:
    """Look-ups in rising order; only the directory and the block in use are in memory."""

    def __init__(self, where: str, parts: list[tuple[str, str]]) -> None:
        self.files, self.root = fs.FileSystem.from_uri(where)
        self.parts, self.part, self.block = parts, None, (None, [])

    def starting_with(self, prefix: str) -> Iterator[list]:
        """Index entries that start with ``prefix``, block by block."""
        first = max(bisect_left(self.parts, prefix, key=lambda part: part[0]) - 1, 0)
        for start, part in self.parts[first:]:
            if start > prefix and not start.startswith(prefix):
                return
            if part != self.part:
                self.part = part
                with self.files.open_input_stream(f"{self.root}/index/{part}.directory", compression=None) as sparse:
                    self.directory = json.loads(sparse.read())
            yield from self._in_part(prefix)

    def _in_part(self, prefix: str) -> Iterator[list]:
        low = max(bisect_left(self.directory, prefix, key=lambda block: block[0]) - 1, 0)
        for start, offset, length in self.directory[low:]:
            if start > prefix and not start.startswith(prefix):
                return
            if self.block[0] != (self.part, offset):
                with self.files.open_input_file(f"{self.root}/index/{self.part}.blocks") as blocks:
                    self.block = (self.part, offset), json.loads(zlib.decompress(blocks.read_at(length, offset), _GZIP))
            entries = self.block[1]
            begin = bisect_left(entries, prefix, key=lambda entry: entry[0])
            stop = bisect_right(entries, prefix, begin, key=lambda entry: entry[0][: len(prefix)])
            if begin < stop:
                yield entries[begin:stop]


def read_records(places: DataFrame, folder: str) -> DataFrame:
    """Read the records at the given places, each alone.

    Returns ``page_id``, ``url`` (percent-encoded where it wasn't plain),
    ``record_type``, ``refers_to`` (for a revisit, the page_id stored in full),
    ``payload_bytes`` and ``payload_digest`` of the full payload, and ``payload``,
    NULL for a revisit. A stored payload that doesn't have the digest in its
    record ends the job.
    """
    where = qualified(places.sparkSession, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(where)
        name = archive = None
        for batch in batches:
            rows, size = [], 0
            for row in batch.to_pylist():
                if row["archive"] != name:
                    name, archive = row["archive"], files.open_input_file(f"{root}/archives/{row['archive']}")
                rows.append(_parsed(zlib.decompress(archive.read_at(row["length"], row["start"]), _GZIP)))
                size += len(rows[-1]["payload"] or b"")
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, _RECORD)

    ordered = places.repartitionByRange("archive", "start").sortWithinPartitions("archive", "start")
    return ordered.mapInArrow(read, RECORD)


_RECORD = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
])


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _parsed(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    answer, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"]
    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return {
        "page_id": _page(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "record_type": kind,
        "refers_to": _page(fields.get("WARC-Refers-To")), "payload_bytes": int(_fields(answer)["Content-Length"]),
        "payload_digest": digest, "payload": payload if kind == "response" else None,
    }
