"""WARC archives of web pages with an index for random access.

Every record is a gzip member of its own. The index holds each record's file,
offset, length, URL and payload digest, so a selection of records is read by
sorted, coalesced byte ranges without scanning the archives.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from yardstar.llm.common import open_storage, shared_folder, written

FILE_BYTES = 128 << 20
RANGE_BYTES = 4 << 20
GAP_BYTES = 64 << 10
TASK_BYTES = 4 * RANGE_BYTES
PRINTABLE = "".join(map(chr, range(33, 127)))
INDEX = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
         "file string, offset long, length long")


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, date: str,
           revisits: bool, refers_to: int | None = None) -> tuple[bytes, str]:
    """One WARC record and its payload digest. A revisit carries the HTTP headers,
    with the payload's length, but not the payload."""
    digest = base32_sha1(payload)
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisits else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisits else 'response'}",
            f"WARC-Record-ID: {_urn(page_id)}", f"WARC-Date: {date}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=PRINTABLE)}")
    if revisits:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: {_urn(refers_to)}"]
    head += [f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", digest


def _headers(text: bytes) -> dict[str, str]:
    lines = text.decode("utf-8").split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines if ": " in line)


def parse_record(data: bytes) -> dict:
    """Fields of one record; ``payload`` is None for a revisit. A payload that
    does not match its digest is an error."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _headers(head)
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest, revisits = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
    if not revisits and base32_sha1(payload) != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    number = lambda urn: int(x) if (x := urn[len("<urn:page:"):-1]) else None
    return {"page_id": number(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"],
            "refers_to": number(fields["WARC-Refers-To"]) if revisits else None,
            "payload_bytes": int(_headers(http)["Content-Length"]), "payload_digest": digest,
            "payload": None if revisits else payload}


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html) and return
    the index, itself written to shared storage.

    Of pages with equal html of at least ``min_bytes`` bytes, that with the largest
    page_id is a response and the others revisit it; rows that share that page_id
    are all responses. Null html is empty, a null url is left out, a null page_id
    counts as smallest. An empty table writes no file. Further columns are ignored."""
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("sum"))
    # Written first, so that the join can split the pages of one frequent payload.
    newest = written(pages.groupBy(F.col("sum").alias("of")).agg(F.max("page_id").alias("response")), "newest-pages")
    revisits = ((F.octet_length("html") >= min_bytes)
                & ~F.col("page_id").eqNullSafe(F.col("response")))
    rows = (pages.join(newest, F.col("sum") == F.col("of"))
            .select("page_id", "url", "html", F.when(revisits, F.col("response")).alias("response"),
                    revisits.alias("revisits")))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        stream, name, at, storage, path = None, None, 0, None, None
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                out = []
                for row in batch.slice(start, 500).to_pylist():
                    if stream is not None and at >= FILE_BYTES:
                        stream.close()
                        stream = None
                    if stream is None:
                        storage, path = open_storage(folder)
                        storage.create_dir(path, recursive=True)
                        name, at = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                        stream = storage.open_output_stream(f"{path}/{name}", compression=None)
                    data, digest = record(row["page_id"], row["url"], row["html"].encode(), date,
                                          row["revisits"], row["response"])
                    data = gzip.compress(data, 5, mtime=0)
                    stream.write(data)
                    out.append({"page_id": row["page_id"], "url": row["url"],
                                "record_type": "revisit" if row["revisits"] else "response",
                                "refers_to": row["response"], "payload_digest": digest,
                                "file": name, "offset": at, "length": len(data)})
                    at += len(data)
                yield from pa.Table.from_pylist(out, schema=_arrow_index()).to_batches()
        if stream is not None:
            stream.close()

    return written(rows.mapInArrow(write, INDEX), "warc-index")


def _arrow_index() -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, INDEX.split(", "))])


def _ranges(rows: list[tuple[str, int, int]]) -> Iterator[list[tuple[str, int, int]]]:
    """Group sorted (file, offset, length) so that near records share one read."""
    group: list = []
    for row in rows:
        if group and (row[0] != group[0][0] or row[1] - group[-1][1] - group[-1][2] > GAP_BYTES
                      or row[1] + row[2] - group[0][1] > RANGE_BYTES):
            yield group
            group = []
        group.append(row)
    if group:
        yield group


def read_archives(selected: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``selected`` (rows of the index) names. Returns
    page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload.
    Tasks share the archives by stretches of bytes, about ``TASK_BYTES`` each."""
    size = selected.agg(F.sum("length")).first()[0] or 0

    def read(batches):
        name, file = None, None
        for batch in batches:
            rows = list(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))))
            for group in _ranges(rows):
                if group[0][0] != name:
                    storage, path = open_storage(folder)
                    name = group[0][0]
                    file = storage.open_input_file(f"{path}/{name}")
                low = group[0][1]
                file.seek(low)
                data = file.read(group[-1][1] + group[-1][2] - low)
                found = [parse_record(gzip.decompress(data[at - low:at - low + n]))
                         for _, at, n in group]
                yield from pa.Table.from_pylist(found, schema=pa.schema([
                    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                    ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                    ("payload_digest", pa.string()), ("payload", pa.binary())])).to_batches()

    return (selected.select("file", "offset", "length")
            .repartition(size // TASK_BYTES + 1, "file", F.floor(F.col("offset") / RANGE_BYTES))
            .sortWithinPartitions("file", "offset").mapInArrow(
                read, "page_id long, url string, record_type string, refers_to long, "
                      "payload_bytes long, payload_digest string, payload binary"))


def archive_report(spark, source_dir: str) -> DataFrame:
    """Archive all pages and describe each record as read back from the archives."""
    folder = shared_folder(spark, "archives")
    index = write_archives(spark.read.parquet(f"{source_dir}/pages.parquet"), folder)
    return read_archives(index, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
