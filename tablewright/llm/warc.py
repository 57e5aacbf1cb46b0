"""Web archives: written with an index, read back by coalesced byte ranges.

Each task writes one archive of WARC/1.1 records, every record a gzip member of
its own.  The index is stored beside the archives, with one row per record:
file, offset, length, URL and payload digest.  Reading starts from the index:
the selected records are sorted by place, and ranges that lie close together are
fetched in one read.

Of pages with equal payloads, the one with the smallest id is stored as a
response; the others are revisits, which refer to it and hold no payload.

Defined cases: a null payload is an empty payload.  A null id is above every
other; rows that repeat the smallest id and the payload are all responses.  Line
breaks in a URL are percent-encoded, as they would end its header.  Archives
left by failed attempts are never in the index.  An empty table gives an empty
index.  A record is held in memory whole, one at a time; other columns are not kept.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INDEX = "file string, offset long, length long, url string, payload_digest string, page string"
#: Payloads of fewer bytes are always stored.
MIN_REVISIT = 0
#: Bytes between two records that are still read along, and the most in one read.
GAP, READ = 64 * 1024, 8 * 1024 * 1024
#: Bytes of archives that one task reads back.
TASK_BYTES = 8 * READ
#: Hadoop's names of stores, where the file library has another.
SCHEMES = {"s3a": "s3", "s3n": "s3"}


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def store_uri(folder: str) -> str:
    """The folder's URI as the file library spells it."""
    scheme, mark, rest = folder.partition("://")
    return SCHEMES.get(scheme.lower(), scheme) + mark + rest


def _file_system(folder: str):
    """The store of a folder, by the folder's URI, and the path within it."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(store_uri(folder))


def _record(page: str, url: str | None, payload: bytes, first: str | None, date: str) -> tuple[bytes, str]:
    digest = payload_digest(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {(url or '').replace(chr(13), '%0D').replace(chr(10), '%0A')}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if first is not None:
        headers[3:3] = [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{first}>",
        ]
    return gzip.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 4, mtime=0), digest


def _parsed(record: bytes) -> dict[str, object]:
    """Headers of a record, its HTTP length and its payload."""
    head, _, rest = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    fields["payload"] = payload
    fields["payload_bytes"] = int(http.rsplit(b" ", 1)[1])
    return fields


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_revisit: int = MIN_REVISIT,
) -> DataFrame:
    """Write every row as a record below ``folder``; returns the stored index."""
    payload = F.coalesce(F.col(f"`{payload_col}`"), F.lit(""))
    ident = F.col(f"`{id_col}`")
    # Digest and length name a payload; the smallest id of each is combined before the shuffle.
    key = F.unhex(F.sha2(payload, 256))
    firsts = (
        pages.where(F.octet_length(payload) >= min_revisit)
        .groupBy(key.alias("key"))
        .agg(F.min(ident).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
    )
    rows = pages.select(
        key.alias("key"), ident.alias("id"), F.col(f"`{url_col}`").alias("url"), payload.alias("payload")
    ).join(firsts, "key", "left")
    named = rows.select(
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("page"),
        "url",
        "payload",
        F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first").cast("string")).alias("first"),
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = _file_system(folder)
        store.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"  # a repeated attempt writes a file of its own
        out, offset = None, 0
        for batch in batches:
            index = []
            for page, url, payload, first in zip(batch["page"], batch["url"], batch["payload"], batch["first"], strict=True):
                out = out or store.open_output_stream(f"{path}/{name}", compression=None)
                record, digest = _record(page, url, payload.encode(), first, date)
                out.write(record)
                index.append((name, offset, len(record), url, digest, page))
                offset += len(record)
            yield pd.DataFrame(index, columns=["file", "offset", "length", "url", "payload_digest", "page"])
        if out:
            out.close()

    stored = f"{folder}/index"
    named.mapInPandas(write, INDEX).write.parquet(stored)
    return pages.sparkSession.read.parquet(stored)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Fetch the records that rows of an index name.

    Returns ``page, url, record_type, refers_to, payload_bytes, payload_digest,
    payload``; the payload of a revisit is null.  A payload that doesn't match
    its digest is an error.
    """

    def ranges(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        """Sorted rows in groups that one read serves."""
        ends = rows["offset"] + rows["length"]
        new = (rows["file"] != rows["file"].shift()) | (rows["offset"] - ends.shift() > GAP)
        group = new.cumsum().astype(str) + "/" + (rows["offset"] // READ).astype(str)
        for _, part in rows.groupby(group, sort=False):
            yield part

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = _file_system(folder)
        for batch in batches:
            for part in ranges(batch):
                begin = int(part["offset"].iloc[0])
                with store.open_input_file(f"{path}/{part['file'].iloc[0]}") as file:
                    data = file.read_at(int(part["offset"].iloc[-1] + part["length"].iloc[-1]) - begin, begin)
                out = []
                for offset, length in zip(part["offset"] - begin, part["length"], strict=True):
                    record = _parsed(data[offset : offset + length])
                    digest = record["WARC-Payload-Digest"].removeprefix("sha1:")
                    whole = record["WARC-Type"] == "response"
                    if whole and payload_digest(record["payload"]) != digest:
                        raise ValueError(f"damaged payload: record {record['WARC-Record-ID']} in {part['file'].iloc[0]}")
                    refers_to = record.get("WARC-Refers-To")
                    out.append(
                        (
                            record["WARC-Record-ID"][10:-1],
                            record["WARC-Target-URI"],
                            record["WARC-Type"],
                            refers_to and refers_to[10:-1],
                            record["payload_bytes"],
                            digest,
                            record["payload"] if whole else None,
                        )
                    )
                yield pd.DataFrame(
                    out,
                    columns=["page", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"],
                )

    # Rows of an index are small whatever they stand for, so the number of tasks follows the archives' bytes.
    n_bytes = index.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, math.ceil(n_bytes / TASK_BYTES))
    return (
        index.select("file", "offset", "length")
        .repartition(tasks, "file", F.floor(F.col("offset") / READ))
        .sortWithinPartitions("file", "offset")
        .mapInPandas(
            read,
            "page string, url string, record_type string, refers_to string, payload_bytes long,"
            " payload_digest string, payload binary",
        )
    )
