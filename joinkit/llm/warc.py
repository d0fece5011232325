"""WARC archives: written with one gzip member per record, and read back in splits.

Writing: a payload of at least ``MIN_SHARED_BYTES`` that several pages share is
stored once, as the response of the page with the largest id; the others become
revisit records that refer to it.  Each task writes an archive of its own under
a name that no other attempt uses, and only the archives of tasks that succeeded
enter the list of archives, so reruns and lost executors leave no double records.

Reading: an archive is cut into byte ranges.  A task looks for the gzip magic
number in its range, takes a place for the start of a record only if a WARC
header can be decoded there, and reads every record that starts inside its
range, even if it ends beyond.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinkit.llm.bitmap import split_by_keys
from joinkit.session import run_dir
from joinkit.sources.tables import read_table, store_parquet

MIN_SHARED_BYTES = 1000
SPLIT_BYTES = 8 << 20
#: Bytes read at once, and bytes unpacked at once.
_CHUNK, _STEP = 1 << 18, 1 << 14
_GZIP = b"\x1f\x8b\x08"
_PAGE = "urn:x-page:"
#: The pages carry no time of capture.
_UNDATED = "1970-01-01T00:00:00Z"


def _open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path on it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def encode_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool) -> bytes:
    """One record as a gzip member; ``digest`` is the payload's SHA-1 in hex."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{_PAGE}{'' if page_id is None else page_id}>",
        f"WARC-Date: {_UNDATED}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=';/?:@&=+$,#%[]!*()~-_.')}")
    if revisit:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <{_PAGE}{refers_to}>")
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}


def _page_id(record_id: str | None) -> int | None:
    """The page that a record id of ``encode_record`` names; other archives' ids name none."""
    number = re.fullmatch(f"{_PAGE}(-?[0-9]+)", record_id or "")
    return int(number[1]) if number else None


def _hex_digest(digest: str | None) -> str | None:
    """A SHA-1 digest header in hex; digests of other kinds stay as they are."""
    kind, _, value = (digest or "").partition(":")
    if kind.lower() == "sha1" and re.fullmatch("[A-Za-z2-7]{32}", value):
        return base64.b32decode(value.upper()).hex()
    return value.lower() if kind.lower() == "sha1" else digest


def decode_record(record: bytes) -> dict:
    """Fields of an inflated record of any type; those that it doesn't state are None.

    The payload is what follows the HTTP headers, or the whole block of a record
    without such headers.  A revisit has none; its digest and size are those
    that its headers give for the full payload.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _headers(head)
    length = warc.get("content-length")
    block = rest.removesuffix(b"\r\n\r\n") if length is None else rest[: int(length)]
    http, payload = b"", block
    if warc.get("content-type", "application/http" if block.startswith(b"HTTP/") else "").lower().startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
    revisit = warc.get("warc-type") == "revisit"
    stated = _headers(http).get("content-length", "")
    record_id, refers_to = (warc[n].strip("<>") if n in warc else None for n in ("warc-record-id", "warc-refers-to"))
    return {
        "page_id": _page_id(record_id),
        "payload_bytes": len(payload) if not revisit else int(stated) if re.fullmatch("[0-9]{1,18}", stated) else None,
        "payload_digest": _hex_digest(warc.get("warc-payload-digest")) if revisit else hashlib.sha1(payload).hexdigest(),
        "record_type": warc.get("warc-type"),
        "refers_to": _page_id(refers_to),
        "url": warc["warc-target-uri"].strip("<>") if "warc-target-uri" in warc else None,
        "record_id": record_id,
        "refers_to_id": refers_to,
        "payload": None if revisit else payload,
    }


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Store each row of ``pages`` (``page_id``, ``url``, ``html``) as a record; returns the archives' ``path`` and ``length``.

    A NULL html is an empty payload.  Rows that repeat both id and payload stay
    responses of their own.  Other columns are not stored.  An empty table
    gives no archives.
    """
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    large = F.octet_length("payload") >= MIN_SHARED_BYTES
    shared = store_parquet(
        rows.filter(large).groupBy("digest").agg(F.max("page_id").alias("response"), F.min("page_id").alias("least"), F.count_if(F.col("page_id").isNull()).alias("unnamed"))
        .filter("response IS NOT NULL AND (least < response OR unnamed > 0)").select("digest", "response"),
        f"{folder}-shared",
    )
    # Only payloads that occur with several ids are shuffled to their response.
    possible, others = split_by_keys(rows, shared, "digest")
    planned = possible.join(shared, "digest", "left").select(*rows.columns, "response").union(others.withColumn("response", F.lit(None).cast("bigint")))
    planned = planned.withColumn("revisit", F.col("response").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, length, out = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, None
        store, place = _open_store(path)
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    store.create_dir(place.rpartition("/")[0], recursive=True)
                    out = store.open_output_stream(place, compression=None)
                member = encode_record(row["page_id"], row["url"], row["payload"], row["digest"], row["response"], row["revisit"])
                out.write(member)
                length += len(member)
        if out is not None:
            out.close()
            yield pa.record_batch({"path": [path], "length": [length]})

    return store_parquet(planned.mapInArrow(write, "path string, length bigint"), f"{folder}-list")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``length`` of every .warc.gz file in a folder."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path", "length")


class ReadAhead:
    """A file read once from ``position`` on; bytes can be looked at before they are taken."""

    def __init__(self, file: pa.NativeFile, position: int):
        file.seek(position)
        self._file, self._bytes, self._at = file, b"", 0
        self.position = position

    def look(self, n: int = _STEP) -> bytes:
        """The next ``n`` bytes, fewer at the end of the file."""
        while len(self._bytes) - self._at < n and (more := self._file.read(_CHUNK)):
            self._bytes, self._at = self._bytes[self._at :] + more, 0
        return self._bytes[self._at : self._at + n]

    def take(self, n: int) -> None:
        self._at += n
        self.position += n


def _starts_record(member: bytes) -> bool:
    """Whether a gzip member that begins with a WARC header can be decoded from its first bytes."""
    try:
        return zlib.decompressobj(wbits=31).decompress(member[:512], 64).startswith(b"WARC/")
    except zlib.error:
        return False


def _inflate(archive: ReadAhead) -> bytes:
    """The member that comes next."""
    start, inflater, parts = archive.position, zlib.decompressobj(wbits=31), []
    while not inflater.eof:
        packed = archive.look()
        if not packed:
            raise EOFError(f"the record at byte {start} is cut off")
        parts.append(inflater.decompress(packed))
        archive.take(len(packed) - len(inflater.unused_data))
    return b"".join(parts)


def records_in(file: pa.NativeFile, start: int, stop: int) -> Iterator[bytes]:
    """The inflated records that start at bytes ``start`` to ``stop - 1`` of an archive, in one pass over these bytes."""
    archive = ReadAhead(file, start)
    while archive.position < stop and (ahead := archive.look()):
        at = ahead.find(_GZIP)
        if at:
            archive.take(at if at > 0 else max(1, len(ahead) - len(_GZIP) + 1))
        elif _starts_record(ahead):
            yield _inflate(archive)
        else:
            archive.take(1)


_FIELDS = {
    "page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(),
    "refers_to": pa.int64(), "url": pa.string(), "record_id": pa.string(), "refers_to_id": pa.string(), "payload": pa.binary(),
}


def _read_splits(names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(rows: list[dict]) -> pa.RecordBatch:
            return pa.record_batch({n: pa.array([r[n] for r in rows], _FIELDS[n]) for n in names})

        for batch in batches:
            for split in batch.to_pylist():
                store, place = _open_store(split["path"])
                rows, held = [], 0
                with store.open_input_file(place) as file:
                    for record in records_in(file, split["start"], split["stop"]):
                        rows.append({n: v for n, v in decode_record(record).items() if n in names})
                        held += len(record) if "payload" in names else 100
                        if held > SPLIT_BYTES:
                            yield packed(rows)
                            rows, held = [], 0
                yield packed(rows)

    return read


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES, payloads: bool = True) -> DataFrame:
    """The records of ``archives`` (``path``, ``length``), a row each; ``payloads=False`` leaves the payloads out.

    ``record_id`` and ``refers_to_id`` are the ids as the archive has them;
    ``page_id`` and ``refers_to`` are the pages they name in archives of ``write_archives``.
    """
    names = [n for n in _FIELDS if payloads or n != "payload"]
    kinds = {pa.int64(): "bigint", pa.string(): "string", pa.binary(): "binary"}
    spark = archives.sparkSession
    n_splits = archives.agg(F.sum(F.ceil(F.col("length") / split_bytes))).first()[0] or 1
    splits = (
        archives.filter("length > 0").select("path", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))).alias("start"))
        .select("path", F.col("start").cast("bigint"), F.least("length", F.col("start") + split_bytes).cast("bigint").alias("stop"))
    )
    # The rows are tiny but stand for much reading, so their number of tasks is given rather than derived from their size.
    n_tasks = max(1, min(int(n_splits), 8 * spark.sparkContext.defaultParallelism))
    return splits.repartition(n_tasks).mapInArrow(_read_splits(names), ", ".join(f"{n} {kinds[_FIELDS[n]]}" for n in names))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and return what each page's record says."""
    archives = write_archives(read_table(spark, tables_dir, "pages"), run_dir(spark, "warc"))
    return read_archives(archives, payloads=False).drop("record_id", "refers_to_id")
