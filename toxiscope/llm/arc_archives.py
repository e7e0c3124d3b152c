"""Convert legacy ARC web archives to WARC archives.

Archives are read whole, as binary files, so those converted here should keep to the usual
size of about 100 MB.  Both kinds are written as one gzip member per record.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from toxiscope.session import shared_dir

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LEAST_REVISIT = 100
#: Lists of revisits up to this size are sent to all executors; larger ones meet the archives by a shuffle.
BROADCAST_BYTES = 32 << 20
ENDING = gzip.compress(b"", mtime=0)
RECORD_SCHEMA = ("archive string, offset long, record_id string, record_type string, date string, url string, "
                 "headers string, payload_bytes long, payload_digest string, refers_to string")


def gzip_member(data: bytes) -> bytes:
    """One gzip member."""
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def write_archives(archives: DataFrame, path: str) -> None:
    """Write each row's ``content`` (gzip members) to a file of its own below ``path``.

    Spark's text writer ends each row with a separator; an empty gzip member serves as such,
    so the files stay valid and can go to any file system that Spark can write.
    """
    (archives.select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1")
     .option("lineSep", ENDING.decode("latin-1")).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The archives below ``path``: (archive, content)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select(F.col("path").alias("archive"), "content")


def _unpacked(content: bytes) -> bytes:
    """An archive's records; a compressed archive that is cut or damaged counts up to there."""
    if content[:2] != b"\x1f\x8b":
        return content
    stream, data = gzip.GzipFile(fileobj=io.BytesIO(content)), bytearray()
    try:
        while chunk := stream.read1(1 << 20):
            data += chunk
    except (EOFError, OSError, zlib.error):
        pass
    return bytes(data)


def _header_fields(line: str, names: list[str]) -> dict[str, str] | None:
    """The fields of a record's header line, or None if it is no such line."""
    # A URL may hold blanks, so fields are taken from the end of the line.
    fields = dict(zip(names, line.rsplit(" ", len(names) - 1)))
    size, date = fields.get(names[-1], ""), fields.get("archive-date", "")
    return fields if re.fullmatch("[0-9]+", size) and re.match("[0-9]{4}", date) else None


def arc_records(content: bytes, damaged: list[tuple[int, str]] | None = None) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and document of each record of an ARC archive.

    The first record describes the archive: its version and, on its second line, the names of
    the fields in all further header lines (five in version 1, ten in version 2).  Documents
    are cut by the declared length, never by their content.

    Records that can't be read are left out; ``damaged`` gets their offset and what is wrong.  After an
    unreadable header line the next line that is a header starts the next record.
    """
    data, damaged = _unpacked(content), [] if damaged is None else damaged
    at, names, lost = 0, None, False
    while at < len(data):
        end = data.find(b"\n", at)
        end = end if end >= 0 else len(data)
        line = data[at:end].decode("utf-8", "replace").strip("\r")
        if not line:
            at = end + 1
            continue
        fields = _header_fields(line, names or ARC_FIELDS["1"])
        if fields is None:
            if not lost:
                damaged.append((at, "unreadable header"))
            at, lost = end + 1, True
            continue
        start, lost = end + 1, False
        stop = start + int(fields[(names or ARC_FIELDS["1"])[-1]])
        body = data[start:stop]
        if stop > len(data):
            damaged.append((at, "cut off"))
        elif names is None:
            version, definition, *_ = [*body.decode("utf-8", "replace").split("\n"), ""]
            names = [x.lower() for x in definition.split()] or ARC_FIELDS.get(version.split(" ")[0])
            if not names:
                damaged.append((at, "unknown version"))
                return
        else:
            yield at, fields, body
        at = stop


#: Header fields by version of the ARC format.
ARC_FIELDS = {
    "1": ["url", "ip-address", "archive-date", "content-type", "archive-length"],
    "2": ["url", "ip-address", "archive-date", "content-type", "result-code", "checksum", "location", "offset", "filename",
          "archive-length"],
}


def split_http(document: bytes) -> tuple[bytes, bytes]:
    """HTTP headers (with the blank line) and payload; a document without headers is all payload."""
    if not document.startswith(b"HTTP/"):
        return b"", document
    end = re.search(rb"\r?\n\r?\n", document)
    return (document[:end.end()], document[end.end():]) if end else (document, b"")


def record_id(archive: str, offset: int) -> str:
    """An identifier that a repeated conversion of the same archive gives again."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{offset}')}>"


def iso_date(date: str) -> str:
    """``yyyyMMddhhmmss`` (missing digits are the earliest possible) as a WARC timestamp."""
    d = (re.sub(r"[^0-9]", "", date) + "00000101000000"[len(re.sub(r"[^0-9]", "", date)):])[:14]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:]}Z"


def warc_record(fields: list[tuple[str, str | None]], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in [*fields, ("Content-Length", str(len(block)))] if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _captures(archives: DataFrame) -> DataFrame:
    """Place, date, URL, size and digest of every document in ARC archives."""

    def listed(batches):
        for batch in batches:
            for name, content in zip(batch.column("archive"), batch.column("content")):
                name, rows = name.as_py(), []
                for offset, fields, document in arc_records(content.as_py()):
                    payload = split_http(document)[1]
                    rows.append({"archive": name, "offset": offset, "date": iso_date(fields["archive-date"]), "url": fields["url"],
                                 "payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest()})
                yield pa.RecordBatch.from_pylist(rows, pa.schema(
                    [("archive", pa.string()), ("offset", pa.int64()), ("date", pa.string()), ("url", pa.string()),
                     ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]))

    return archives.mapInArrow(listed, "archive string, offset long, date string, url string, payload_bytes long, payload_digest string")


def damaged_records(spark: SparkSession, path: str) -> DataFrame:
    """What a conversion leaves out of the ARC archives below ``path``: archive, offset (unpacked) and reason."""

    def listed(batches):
        for batch in batches:
            for name, content in zip(batch.column("archive"), batch.column("content")):
                damaged: list[tuple[int, str]] = []
                for _ in arc_records(content.as_py(), damaged):
                    pass
                yield pa.RecordBatch.from_pylist([{"archive": name.as_py(), "offset": at, "reason": why} for at, why in damaged],
                                                 pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("reason", pa.string())]))

    return read_archives(spark, path).mapInArrow(listed, "archive string, offset long, reason string")


def convert_arcs(spark: SparkSession, arc_path: str, warc_path: str, least_revisit: int = LEAST_REVISIT) -> None:
    """Convert the ARC archives below ``arc_path`` to WARC archives below ``warc_path``.

    Every document becomes a record with identifier, timestamp, URL and SHA-256 payload digest.
    The earliest capture of a payload is its response; later ones of at least ``least_revisit``
    bytes become revisits that keep their HTTP headers and refer to it.  Captures of one moment
    are ordered by URL, archive and place.  Records that can't be read are left out;
    :func:`damaged_records` lists them.  An empty archive becomes one without captures.
    """
    shared_dir(spark)
    archives = read_archives(spark, arc_path)
    captures = _captures(archives).where(F.col("payload_bytes") >= least_revisit)
    place = F.struct("date", "url", "archive", "offset")
    firsts = captures.groupBy(F.col("payload_digest").alias("digest")).agg(
        F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    again = captures.join(firsts, F.col("payload_digest") == F.col("digest")).where(
        (F.col("archive") != F.col("first.archive")) | (F.col("offset") != F.col("first.offset"))).select("archive", "offset", "first").checkpoint()
    revisits = again.groupBy(F.col("archive").alias("of")).agg(F.collect_list(F.struct("offset", "first")).alias("revisits"))
    size = again.agg(F.sum(F.length("archive") + F.length("first.url") + F.length("first.archive") + 40)).first()[0] or 0
    if size <= BROADCAST_BYTES:
        # The archives then stay where they are read.
        revisits = F.broadcast(revisits)

    def converted(batches):
        for batch in batches:
            for name, content, later in zip(*(batch.column(c) for c in ("archive", "content", "revisits"))):
                name, first = name.as_py(), {r["offset"]: r["first"] for r in later.as_py() or []}
                out = bytearray(gzip_member(warc_record([
                    ("WARC-Type", "warcinfo"), ("WARC-Record-ID", record_id(name, -1)), ("WARC-Date", "1970-01-01T00:00:00Z"),
                    ("Content-Type", "application/warc-fields")], f"description: converted from {name}\r\n".encode())))
                for offset, fields, document in arc_records(content.as_py()):
                    headers, payload = split_http(document)
                    source = first.get(offset)
                    revisit = source and [
                        ("WARC-Profile", PROFILE), ("WARC-Refers-To", record_id(source["archive"], source["offset"])),
                        ("WARC-Refers-To-Target-URI", source["url"]), ("WARC-Refers-To-Date", source["date"])]
                    out += gzip_member(warc_record([
                        ("WARC-Type", "revisit" if source else "response" if headers else "resource"),
                        ("WARC-Record-ID", record_id(name, offset)), ("WARC-Date", iso_date(fields["archive-date"])),
                        ("WARC-Target-URI", fields["url"]), ("WARC-IP-Address", fields["ip-address"]),
                        ("WARC-Payload-Digest", f"sha256:{hashlib.sha256(payload).hexdigest()}"), *(revisit or []),
                        ("Content-Type", "application/http; msgtype=response" if headers else fields["content-type"])],
                        headers if source else document))
                yield pa.RecordBatch.from_arrays([pa.array([bytes(out)], pa.binary())], names=["content"])

    joined = archives.join(revisits, F.col("archive") == F.col("of"), "left").select("archive", "content", "revisits")
    write_archives(joined.mapInArrow(converted, "content binary"), warc_path)


def read_warcs(spark: SparkSession, path: str) -> DataFrame:
    """The captures in the WARC archives below ``path``.

    Returns archive, offset, record_id, record_type, date, url, headers (HTTP), payload_bytes,
    payload_digest (bare hex) and refers_to.  A revisit holds no payload: its size is null and
    its digest the declared one; for others both are taken from the payload.
    """

    def listed(batches):
        for batch in batches:
            for name, content in zip(batch.column("archive"), batch.column("content")):
                stream, rows = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content.as_py()))), []
                while line := stream.readline():
                    if not line.startswith(b"WARC/"):
                        continue
                    offset, fields = stream.tell() - len(line), {}
                    while (line := stream.readline().strip()):
                        key, _, value = line.decode("utf-8", "replace").partition(":")
                        fields[key.lower()] = value.strip()
                    block = stream.read(int(fields["content-length"]))
                    if fields["warc-type"] == "warcinfo":
                        continue
                    headers, payload = split_http(block)
                    revisit = fields["warc-type"] == "revisit"
                    rows.append({
                        "archive": name.as_py(), "offset": offset, "record_id": fields["warc-record-id"],
                        "record_type": fields["warc-type"], "date": fields["warc-date"], "url": fields["warc-target-uri"],
                        "headers": headers.decode("utf-8", "replace"), "payload_bytes": None if revisit else len(payload),
                        "payload_digest": fields["warc-payload-digest"].partition(":")[2] if revisit
                        else hashlib.sha256(payload).hexdigest(), "refers_to": fields.get("warc-refers-to")})
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                    [(c, pa.int64() if kind == "long" else pa.string()) for c, kind in
                     (x.split() for x in RECORD_SCHEMA.split(", "))]))

    return read_archives(spark, path).mapInArrow(listed, RECORD_SCHEMA)
