"""Web archives (WARC): written or found with an index, read back by it.

Every task writes its pages into an archive file of its own and returns an index
row for each record: where it starts, how long it is, its URL and digest. The
index is what counts: a task that runs again writes a new file, and files
that no index row names are never read. Reads start from index rows: those that
lie close together in one file become one read of a byte range.

Records are gzip members of their own, as usual in ``.warc.gz`` files. Pages
with a payload that an earlier page has are written as revisits without it.
:func:`index_archives` makes the index of archives that come from elsewhere.
"""

from __future__ import annotations

import gzip
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probewise.operators.dimension import broadcast_if_small, freeze, measure

# Smaller payloads are repeated rather than referred to.
REVISIT_BYTES = 100
FILE_BYTES = 1_000_000_000
COMPRESSION = 4
# Byte ranges this close are read in one go, up to so many bytes.
GAP_BYTES = 64_000
READ_BYTES = 8_000_000
# Index rows of one file are dealt to tasks by stretches of this length.
STRETCH_BYTES = 32_000_000

# Bytes of a foreign archive that are unpacked at once.
CHUNK_BYTES = 64_000
# Ends the head of a record, that of an HTTP message, and the whole record.
_END = b"\r\n\r\n"

INDEX = "file string, offset long, length long, record_type string, record_id string, url string, digest string, page_id long"
RECORD = (
    "page_id long, record_type string, url string, payload binary, payload_bytes long, payload_digest string, refers_to long, "
    "record_id string, date string, refers_to_record string"
)
_INDEX_KINDS = (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int64())
_RECORD_KINDS = (pa.int64(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string())


def storage(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder named as Spark names it."""
    uri = re.sub(r"^s3[an]:", "s3:", uri)
    uri = re.sub(r"^file:/*", "/", uri)
    return fs.FileSystem.from_uri(uri)


def revisits(pages: DataFrame, least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """``page_id, digest, refers_to`` of pages whose payload a page with a smaller id has.

    ``pages`` has ``page_id, digest, bytes``.
    """
    long = pages.filter(F.col("bytes") >= least_bytes).select("page_id", "digest")
    first = long.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    return long.join(first, "digest").filter(F.col("page_id") != F.col("refers_to")).select("page_id", "digest", "refers_to").distinct()


def write_archives(spark: SparkSession, pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write a record for each page below ``folder`` and return the index, which is stored there too.

    A null page has an empty payload. A null URL is written as the record's own
    id. Records are dated by the time of writing. Their ids are unique to the run
    and end in the page's id; only rows that repeat a page's id repeat a record's.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    own = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    seen = freeze(spark, own.select("page_id", "digest", F.octet_length("payload").alias("bytes")), f"{folder}/digests")
    again = freeze(spark, revisits(seen), f"{folder}/revisits")
    linked = own.join(broadcast_if_small(again, *measure(again)), ["page_id", "digest"], "left").select("page_id", "url", "digest", "payload", "refers_to")
    names, date = f"urn:uuid:{uuid.uuid4()}", datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _write(batches, folder, names, date)

    return freeze(spark, linked.mapInArrow(write, INDEX), f"{folder}/index")


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The index of all ``.warc`` and ``.warc.gz`` files below ``folder``, whoever wrote them.

    A task reads a file from start to end, one piece at a time. Compressed
    records must be gzip members of their own, as the format advises; a file with
    several in one member is refused. A record cut off at the end of a file is left
    out. ``digest`` is what the record states, or null.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.{warc,warc.gz}").load(folder)
    return found.select("path").mapInArrow(_index, INDEX)


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` rows name, as ``RECORD`` says.

    The payload is what follows the HTTP header, or the whole block of a record
    that is not HTTP, as stored: no transfer or content coding is undone. A revisit
    has no payload, but the length and the digest of the one it refers to, where
    stated. ``page_id`` and ``refers_to`` are null in archives from elsewhere.
    """
    # Index rows are tiny beside what they name, so the number of tasks follows the archives' size.
    size = index.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-size // STRETCH_BYTES))
    stretch = F.floor(F.col("offset") / STRETCH_BYTES)
    dealt = index.select("file", "offset", "length").withColumn("stretch", stretch).repartition(tasks, "file", "stretch")
    return dealt.drop("stretch").sortWithinPartitions("file", "offset").mapInArrow(_read, RECORD)


def _batch(rows: list[tuple], schema: str, kinds: tuple) -> pa.RecordBatch:
    names = [column.split()[0] for column in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)


def _write(batches: Iterator[pa.RecordBatch], folder: str, names: str, date: str) -> Iterator[pa.RecordBatch]:
    where, path = storage(folder)
    where.create_dir(f"{path}/archives", recursive=True)
    out, name, offset = None, "", 0
    try:
        for batch in batches:
            rows = []
            for page, url, digest, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None or offset > FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"archives/{uuid.uuid4().hex}.warc.gz", 0
                    out = where.open_output_stream(f"{path}/{name}", compression=None)
                fields = {
                    "WARC-Type": "response" if refers_to is None else "revisit",
                    "WARC-Record-ID": f"urn:uuid:{uuid.uuid4()}" if page is None else f"{names}#{page}",
                    "WARC-Date": date,
                    "WARC-Payload-Digest": f"sha256:{digest}",
                }
                if refers_to is not None:
                    fields["WARC-Refers-To"] = f"<{names}#{refers_to}>"
                    fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                record = gzip.compress(_record(fields, url, payload), COMPRESSION, mtime=0)
                out.write(record)
                rows.append((f"{folder}/{name}", offset, len(record), fields["WARC-Type"], fields["WARC-Record-ID"], url, digest, page))
                offset += len(record)
            if rows:
                yield _batch(rows, INDEX, _INDEX_KINDS)
    finally:
        if out is not None:
            out.close()


def _record(fields: dict[str, str], url: str | None, payload: bytes) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if fields["WARC-Type"] == "response" else b"")
    name = fields["WARC-Record-ID"]
    fields = fields | {
        "WARC-Record-ID": f"<{name}>",
        # Characters that would end the line or are not ASCII are percent-encoded.
        "WARC-Target-URI": name if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.column(0).to_pylist():
            where, path = storage(file)
            with where.open_input_file(path) as stream:
                rows = []
                for offset, length, head in (_members if stream.read_at(2, 0) == b"\x1f\x8b" else _plain)(stream):
                    fields = _fields(head)
                    name = fields["warc-record-id"].strip("<>")
                    rows.append((file, offset, length, fields["warc-type"], name, _uri(fields), _digest(fields), _page(name)))
                    if len(rows) == 10_000:
                        yield _batch(rows, INDEX, _INDEX_KINDS)
                        rows = []
                if rows:
                    yield _batch(rows, INDEX, _INDEX_KINDS)


def _members(stream: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and head of each record that is a gzip member."""
    data, offset = b"", 0
    stream.seek(0)
    while True:
        inflate, length, size, head = zlib.decompressobj(zlib.MAX_WBITS | 16), 0, 0, b""
        while not inflate.eof:
            data = data or stream.read(CHUNK_BYTES)
            if not data:
                return
            text = inflate.decompress(data)
            size += len(text)
            if _END not in head:
                head += text
            length += len(data) - len(inflate.unused_data)
            data = inflate.unused_data
        head = head.partition(_END)[0]
        if size > len(head) + int(_fields(head)["content-length"]) + len(_END + _END):
            raise ValueError(f"the gzip member at byte {offset} holds more than one record")
        yield offset, length, head
        offset += length


def _plain(stream: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and head of each record of an archive that is not compressed."""
    offset, end = 0, stream.size()
    while offset < end:
        head = b""
        while _END not in head:
            more = stream.read_at(CHUNK_BYTES, offset + len(head))
            if not more:
                return
            head += more
        head = head.partition(_END)[0]
        length = len(head) + int(_fields(head)["content-length"]) + len(_END + _END)
        if offset + length > end:
            return
        yield offset, length, head
        offset += length


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Records of one file that one read covers, as ``(offset, length)``."""
    file, near = None, []
    for batch in batches:
        for name, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if near and (name != file or offset - sum(near[-1]) > GAP_BYTES or offset + length - near[0][0] > READ_BYTES):
                yield file, near
                near = []
            file = name
            near.append((offset, length))
    if near:
        yield file, near


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    opened, stream = None, None
    for file, near in _ranges(batches):
        if file != opened:
            where, path = storage(file)
            opened, stream = file, where.open_input_file(path)
        start = near[0][0]
        data = stream.read_at(sum(near[-1]) - start, start)
        records = (data[offset - start : offset - start + length] for offset, length in near)
        yield _batch([_parsed(gzip.decompress(r) if r[:2] == b"\x1f\x8b" else r) for r in records], RECORD, _RECORD_KINDS)


def _fields(head: bytes) -> dict[str, str]:
    """Values by lower-case name. A line that begins with white space continues the one before."""
    lines = re.sub(rb"\r\n[ \t]+", b" ", head).decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _uri(fields: dict[str, str]) -> str | None:
    uri = fields.get("warc-target-uri")
    return uri and uri.strip("<>")


def _digest(fields: dict[str, str]) -> str | None:
    digest = fields.get("warc-payload-digest")
    return digest and digest.removeprefix("sha256:")


def _page(record_id: str | None) -> int | None:
    """The page whose id ends a record id of this module."""
    page = re.fullmatch(r"urn:uuid:[0-9a-f-]{36}#(-?\d+)", record_id or "")
    return page and int(page[1])


def _parsed(record: bytes) -> tuple:
    head, _, rest = record.partition(_END)
    fields = _fields(head)
    http, payload = b"", rest[: int(fields["content-length"])]
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(_END)
    size = len(payload)
    if fields["warc-type"] == "revisit":
        stated = _fields(http).get("content-length", "")
        payload, size = None, int(stated) if stated.isdecimal() else None
    name, refers_to = fields["warc-record-id"].strip("<>"), fields.get("warc-refers-to", "").strip("<>") or None
    return _page(name), fields["warc-type"], _uri(fields), payload, size, _digest(fields), _page(refers_to), name, fields.get("warc-date"), refers_to
