"""Web archives in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own. A seek table at the
end of the file, in the layout of the seekable Zstandard format, lists the frames'
sizes, and an index maps each page to its frame and the offset there. A page whose
payload another page has too is a revisit of that page and stores no payload.
"""

from __future__ import annotations

import struct
import uuid
from base64 import b32encode
from hashlib import sha1
from urllib.parse import quote

import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featgrid.llm.files import id_frame, opened, shared_url, stored, write_file
from featgrid.llm.text import read_table
from featgrid.session import fresh_dir

FRAME_BYTES = 1 << 20
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
TAIL = struct.Struct("<IBI")
INDEX = "page_id long, archive string, frame long, offset long"


def payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit has the HTTP headers of its payload without the payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": "sha1:" + payload_digest(payload),
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse(data: memoryview, offset: int) -> tuple[dict[str, str], bytes]:
    """The fields of the record at an offset, those of its HTTP headers included as ``HTTP ...``, and the HTTP body."""

    def fields(at: int, prefix: str) -> int:
        end = at
        while data[end : end + 4] != b"\r\n\r\n":
            end += 1
        for line in bytes(data[at:end]).decode().split("\r\n")[1:]:
            name, _, value = line.partition(": ")
            found[prefix + name] = value
        return end + 4

    found: dict[str, str] = {}
    block = fields(offset, "")
    body = fields(block, "HTTP ")
    return found, bytes(data[body : block + int(found["Content-Length"])])


def payload_facts(fields: dict[str, str], payload: bytes) -> tuple[str, int]:
    """Digest and size of a record's payload. They must be those of its headers; a revisit has the headers alone."""
    told = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["HTTP Content-Length"])
    if fields["WARC-Type"] == "revisit":
        return told
    found = payload_digest(payload), len(payload)
    if found != told:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} differs from its headers")
    return found


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    return struct.pack("<II", SKIPPABLE, len(entries) + TAIL.size) + entries + TAIL.pack(len(frames), 0, SEEKABLE)


def read_seek_table(file) -> list[tuple[int, int]]:
    """Start and compressed size of each frame of an archive."""
    size = file.size()
    file.seek(size - TAIL.size)
    count, _, magic = TAIL.unpack(file.read(TAIL.size))
    if magic != SEEKABLE:
        raise ValueError("no seek table")
    file.seek(size - TAIL.size - 8 * count)
    found, start = [], 0
    for packed, _ in struct.iter_unpack("<II", file.read(8 * count)):
        found.append((start, packed))
        start += packed
    return found


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each row of page_id, url and html, and return the index of the archives.

    Of pages with equal payloads of at least ``least_bytes`` the one with the largest
    page_id is stored, and the others refer to it. Rows that repeat the stored page's
    id are stored too, and so are pages without an id where no page has one. Null html
    is empty. An empty table gives an empty index.
    """
    url, payload = shared_url(pages.sparkSession, folder), F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("html"), F.sha2(payload, 256).alias("digest"))
    groups = rows.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("pages"))
    # The first digit is cut off on both sides: a payload that very many pages share can then be split among tasks.
    groups = groups.where("pages > 1").select(F.substring("digest", 2, 63).alias("same"), F.left("digest", F.lit(1)).alias("first"), "stored")
    marked = rows.select("*", F.substring("digest", 2, 63).alias("same"), F.left("digest", F.lit(1)).alias("first")).join(groups, ["same", "first"], "left")
    revisit = F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored"))

    def write(batches):
        # A task that runs twice writes two files: the index knows the one whose rows it holds.
        path, index, frames = f"{url}/pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.warc.zst", [], []
        squeeze = zstandard.ZstdCompressor(level=3).compress

        def parts():
            held, size = [], 0
            for batch in batches:
                for page_id, address, html, refers_to in batch.itertuples(index=False, name=None):
                    page_id = None if pd.isna(page_id) else int(page_id)
                    held.append(record(page_id, address if isinstance(address, str) else None, html.encode(), None if pd.isna(refers_to) else int(refers_to), date))
                    index.append((page_id, path, len(frames), size))
                    size += len(held[-1])
                    if size >= FRAME_BYTES:
                        packed = squeeze(b"".join(held))
                        frames.append((len(packed), size))
                        held, size = [], 0
                        yield packed
            if held:
                packed = squeeze(b"".join(held))
                frames.append((len(packed), size))
                yield packed
            yield seek_table(frames)

        write_file(path, parts())
        for at in range(0, len(index), 10_000):
            yield id_frame(index[at : at + 10_000], ["page_id", "archive", "frame", "offset"], ("page_id",))

    # Page ids travel as text: pandas would round long ones beside a null.
    sent = marked.select(F.col("page_id").cast("string"), "url", "html", revisit.cast("string").alias("refers_to"))
    return stored(sent.mapInPandas(write, INDEX), "warc-index")


def read_archives(index: DataFrame) -> DataFrame:
    """The records that the rows of an index point to: page_id, record_type, payload_digest, payload_bytes, refers_to and the payload stored there.

    A payload that differs from its record's headers raises an error.
    """

    def number(urn: str | None) -> int | None:
        digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def read(batches):
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for path, rows in batch.groupby("archive"):
                system, name = opened(path)
                with system.open_input_file(name) as file:
                    frames = read_seek_table(file)
                    for frame, offsets in rows.groupby("frame")["offset"]:
                        file.seek(frames[frame][0])
                        data, found = memoryview(expand(file.read(frames[frame][1]))), []
                        for offset in offsets:
                            fields, payload = parse(data, offset)
                            found.append((number(fields["WARC-Record-ID"]), fields["WARC-Type"], *payload_facts(fields, payload), number(fields.get("WARC-Refers-To")), payload))
                        yield id_frame(found, ["page_id", "record_type", "payload_digest", "payload_bytes", "refers_to", "payload"], ("page_id", "refers_to"))

    columns = "page_id long, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"
    return index.select("archive", "frame", "offset").mapInPandas(read, columns)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and report each record as it is read back."""
    index = write_archives(read_table(spark, folder, "pages"), fresh_dir(spark, "warc"))
    return read_archives(index).drop("payload")
