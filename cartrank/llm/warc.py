"""Web archives: pages written as gzipped WARC records, and archives read back in byte ranges.

Every record is a gzip member of its own, so an archive can be read from any place. A task gets a byte
range, looks for the gzip signature, and takes a place for a record only if its content decodes to a
WARC header. It owns the records that start in its range and reads the last one to its end.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartrank.llm.common import Stages, read

#: Payloads of fewer bytes are always stored, as a reference would hardly be shorter.
LEAST_SHARED_BYTES = 1_000
#: Compressed bytes of an archive that one task scans.
RANGE_BYTES = 16 << 20
#: Bytes read from an archive at once.
CHUNK = 1 << 18

_SIGNATURE = b"\x1f\x8b\x08"
_WRITTEN = "1970-01-01T00:00:00Z"


# ---------------------------------------------------------------- records


def _record(kind: str, record_id: str, block: bytes, content_type: str, **headers: str | None) -> bytes:
    lines = {
        "WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": _WRITTEN,
        **{name.replace("_", "-"): value for name, value in headers.items() if value is not None},
        "Content-Type": content_type, "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in lines.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def page_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """A compressed response, or a revisit, which has the response's headers but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return _record(
        "revisit" if refers_to else "response", record_id, http if refers_to else http + payload,
        "application/http; msgtype=response",
        # Nothing in an address may end its header line.
        WARC_Target_URI=url and quote(url, safe="%/:?#[]@!$&'()*+,;=~"),
        WARC_Payload_Digest="sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        WARC_Refers_To=refers_to and f"<{refers_to}>",
        WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to else None,
    )


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(content: bytes) -> dict:
    """The columns of a decompressed record."""
    head, _, rest = content.partition(b"\r\n\r\n")
    headers = _headers(head)
    payload = rest[: int(headers.get("content-length") or 0)]
    kind = headers.get("warc-type")
    size, digest = None, None
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        if kind == "revisit":
            size = int(_headers(http).get("content-length") or 0)
            digest = base64.b32decode(headers.get("warc-payload-digest", "").removeprefix("sha1:")).hex() or None
            payload = None
    if payload is not None:
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    return {
        "record_id": headers.get("warc-record-id", "").strip("<>"),
        "record_type": kind,
        "url": headers.get("warc-target-uri"),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": headers["warc-refers-to"].strip("<>") if "warc-refers-to" in headers else None,
    }


SCHEMA = (
    "record_id string, record_type string, url string, payload binary, payload_bytes long, "
    "payload_digest string, refers_to string"
)


# ---------------------------------------------------------------- reading


def _member(file, at: int) -> tuple[bytes, int] | None:
    """(content, end) of the WARC record whose gzip member starts at ``at``, or None if none does."""
    file.seek(at)
    unpacker, parts, end = zlib.decompressobj(31), [], at
    while not unpacker.eof:
        chunk = file.read(CHUNK)
        if not chunk:
            return None
        try:
            parts.append(unpacker.decompress(chunk))
        except zlib.error:
            return None
        end += len(chunk)
        if len(parts) == 1 and not parts[0].startswith(b"WARC/"):
            return None
    return b"".join(parts), end - len(unpacker.unused_data)


def records_in(file, start: int, end: int) -> Iterator[bytes]:
    """Contents of the records that start from ``start`` on and before ``end``."""
    at = start
    while at < end:
        file.seek(at)
        # A signature may start at the range's last byte.
        window = file.read(min(CHUNK, end - at) + len(_SIGNATURE) - 1)
        place = window.find(_SIGNATURE)
        if len(window) < len(_SIGNATURE):
            return
        if place < 0:
            at += len(window) - len(_SIGNATURE) + 1
            continue
        found = _member(file, at + place)
        if found is None:
            at += place + 1
        else:
            yield found[0]
            at = found[1]


def read_archives(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES, payloads: bool = True) -> DataFrame:
    """Every record of the ``.warc.gz`` files in ``folder``.

    ``payload_bytes`` and ``payload_digest`` (hexadecimal SHA-1) describe the whole payload, also for
    revisits, whose own ``payload`` is null. Without ``payloads`` that column is null throughout. Damaged
    members are left out. The folder must be on a file system that executors can open.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path", "length")
    ranges = files.select("path", F.explode(F.sequence(F.lit(0), F.col("length"), F.lit(range_bytes))).alias("start"))
    tasks = max(1, ranges.count())

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, start in zip(frame.path, frame.start, strict=True):
                system, name = fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))
                with system.open_input_file(name) as file:
                    rows, held = [], 0
                    for content in records_in(file, start, start + range_bytes):
                        row = parse_record(content)
                        if not payloads:
                            row["payload"] = None
                        rows.append(row)
                        held += len(row["payload"] or b"") + 1_000
                        if held > RANGE_BYTES:
                            yield pd.DataFrame(rows)
                            rows, held = [], 0
                    if rows:
                        yield pd.DataFrame(rows)

    return ranges.repartition(tasks, "path", "start").mapInPandas(scan, SCHEMA)


# ---------------------------------------------------------------- writing


def find_copies(pages: DataFrame, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """``page_id`` and ``refers_to`` of pages whose payload another page, the one with the largest id, keeps."""
    payload = F.col("html").cast("binary")
    digests = pages.where(F.octet_length("html") >= least_bytes).select("page_id", F.sha2(payload, 256).alias("digest"))
    kept = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("pages"))
    # Only ids and digests meet here; a payload that many pages share never moves by its digest.
    copies = digests.join(kept.where(F.col("pages") > 1).drop("pages"), "digest")
    return copies.where(F.col("page_id") < F.col("refers_to")).select("page_id", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """Writes ``page_id``, ``url`` and ``html`` as archives, one file per task, and returns their names and records.

    Of pages with equal payloads of at least ``least_bytes`` bytes only one is stored; the others become
    revisits that refer to it. Null texts are empty payloads. A file gets its name when it is complete, so
    a task that is run again replaces its file, and readers never see half a file.
    """
    stages = Stages(pages.sparkSession, "archives")
    dealt = pages.select("page_id", "url", "html").join(find_copies(pages, least_bytes), "page_id", "left")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get()
        system, place = fs.FileSystem.from_uri(re.sub("^file:/+", "/", folder))
        system.create_dir(place, recursive=True)
        name = f"part-{task.partitionId():06d}.warc.gz"
        unfinished, count = f"{place}/_{task.taskAttemptId()}-{name}", 0
        with system.open_output_stream(unfinished, compression=None) as out:
            for frame in frames:
                for page_id, url, html, refers_to in frame[["page_id", "url", "html", "refers_to"]].itertuples(index=False):
                    target = None if pd.isna(refers_to) else f"urn:page:{int(refers_to)}"
                    out.write(page_record(f"urn:page:{page_id}", url, (html or "").encode("utf-8", "replace"), target))
                    count += 1
        system.move(unfinished, f"{place}/{name}")
        yield pd.DataFrame({"name": [name], "records": [count]})

    return stages.keep(dealt.mapInPandas(write, "name string, records long"), "files")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What archives of all pages say about each, after they were written and read back."""
    archives = f"{Stages(spark, 'pages').folder}/archives"
    write_archives(read(spark, folder, "pages"), archives)
    number = lambda name: F.regexp_extract(name, r"^urn:page:(-?\d+)$", 1).cast("long")
    return read_archives(spark, archives, payloads=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )
