"""Write pages as sharded WARC archives and read them back.

Records are sorted by page id and cut into shards at ids that depend on the
data alone, so a rerun gives the same files.  A shard rolls to a new file once
its compressed size is reached.  Every header and digest is made anew from the
payload.  A payload that several pages share is stored once, as the response
of the page with the largest id; the others are revisit records.

Tasks write under temporary names and report the files they finished.  Only
files in that report, which exists only if the job ended well, are renamed and
listed in the manifest, and readers open nothing else.  So neither a lost
executor nor a repeated task can leave half a file or a second copy behind.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

#: Compressed bytes at which a new file begins, unless the caller says otherwise.
ROLL_BYTES = 16 << 20
#: Payload bytes of a shard for each compressed byte of a file: pages shrink to a
#: fourth or less, so a shard makes some files.  With the most shards it makes more.
SHARD_FILES = 8
MAX_SHARDS = 20_000
#: Tasks that read an archive, at most.
READ_TASKS = 20_000
#: Sampled ids for each shard, from which the cuts between shards are taken.
SAMPLED_IDS = 20

FILES = pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("first_id", pa.int64()), ("last_id", pa.int64())])
_STAGED = FILES.append(pa.field("staged", pa.string()))
RECORDS = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
])
_RECORD_IDS = uuid.UUID("6ba7b812-9dad-11d1-80b4-00c04fd430c8")  # the standard's name space for object ids


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI as Hadoop writes it (``file:/x``, ``s3a://x``)."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "/", uri)))


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(_RECORD_IDS, f'page {page_id}')}>"


def _record(row: dict, revisit: bool, date: str) -> bytes:
    """One gzip member with the WARC record of a page."""
    url, page_id, keep_id = row["url"], row["page_id"], row["keep_id"]
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _record_id(page_id), "WARC-Date": date}
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
        if fields["WARC-Target-URI"] != url:
            fields["X-URL-Base64"] = base64.b64encode(url.encode()).decode()
    if page_id is not None:
        fields["X-Page-ID"] = str(page_id)
    fields["WARC-Payload-Digest"] = f"sha1:{base64.b32encode(row['sha1']).decode()}"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % row["size"]
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = _record_id(keep_id)
        fields["X-Refers-To-Page-ID"] = str(keep_id)
    else:
        block += row["payload"]
    fields |= {"WARC-Block-Digest": f"sha1:{_digest(block)}", "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def _cuts(pages: DataFrame, shard_bytes: int) -> list[int]:
    """Page ids at which a new shard begins, from a sample drawn by hash."""
    total = pages.agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length(F.coalesce("html", F.lit("")))).alias("bytes")).first()
    shards = min(MAX_SHARDS, 1 + (total["bytes"] or 0) // shard_bytes)
    if shards == 1:
        return []
    every = max(1, total["n"] // (SAMPLED_IDS * shards))
    drawn = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0).select("page_id").dropna().distinct()
    ids = np.sort(np.array([r.page_id for r in drawn.collect()], np.int64))
    return sorted({int(ids[len(ids) * i // shards]) for i in range(1, shards)}) if len(ids) else []


def write_warc(pages: DataFrame, folder: str, roll_bytes: int = ROLL_BYTES, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive ``pages`` (page_id, url, html) in ``folder``; returns the manifest.

    ``folder`` is a new one that all executors reach.  NULL html is an empty
    payload, and empty payloads are equal to each other.  If the largest
    page_id with a payload is repeated, its first row is the response.  Where
    all ids of a payload are NULL, every row is a response.  Other columns are
    not written.  No pages give a manifest without rows.
    """
    spark = pages.sparkSession
    cuts = np.array(_cuts(pages, SHARD_FILES * roll_bytes), np.int64)
    # Equal payloads are found by their digests alone.  What comes of it, a mark
    # for each page that shares its payload, meets the page in its shard, so
    # payloads are shuffled once.
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"sha1": F.unhex(F.sha1("payload")), "size": F.octet_length("payload").cast("long")}
    )
    digests = hashed.groupBy("page_id", "sha1", "size").agg(F.count(F.lit(1)).alias("pages"))
    shared = (
        digests.groupBy("sha1", "size")
        .agg(F.max("page_id").alias("keep_id"), F.sum("pages").alias("pages"))
        .where("pages > 1 AND keep_id IS NOT NULL")
    )
    marks = digests.drop("pages").join(shared.drop("pages"), ["sha1", "size"])

    @F.pandas_udf("int")
    def shard(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids, side="right"), dtype=np.int32)

    both = hashed.unionByName(marks, allowMissingColumns=True)
    placed = both.withColumn("shard", shard(F.coalesce("page_id", F.lit(-(2**63))))).repartitionById(len(cuts) + 1, F.col("shard"))
    staging = posixpath.join(folder, f"_staging-{uuid.uuid4().hex}")
    _make(staging)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(staging)
        attempt, out, info, shard, part, response = uuid.uuid4().hex, None, {}, None, 0, None

        def close() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pylist([info], _STAGED)

        marked, keep_id = None, None
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["keep_id"] is not None:  # the mark of the rows that follow with this id and payload
                marked, keep_id = (row["page_id"], row["sha1"]), row["keep_id"]
                continue
            row["keep_id"] = keep_id if marked == (row["page_id"], row["sha1"]) else None
            if out is not None and (row["shard"] != shard or info["bytes"] >= roll_bytes):
                yield close()
                out = None
            if out is None:
                part = part + 1 if row["shard"] == shard else 0
                shard = row["shard"]
                name = f"pages-{shard:05d}-{part:05d}.warc.gz"
                out = store.open_output_stream(f"{path}/{attempt}-{name}", compression=None)
                info = {"staged": f"{attempt}-{name}", "file": name, "records": 0, "bytes": 0, "first_id": row["page_id"]}
            # Rows with one id and payload are neighbours: the first is the response of the others.
            revisit = row["keep_id"] is not None and (row["page_id"] != row["keep_id"] or response == marked)
            if not revisit:
                response = (row["page_id"], row["sha1"])
            data = _record(row, revisit, date)
            out.write(data)
            info |= {"records": info["records"] + 1, "bytes": info["bytes"] + len(data), "last_id": row["page_id"]}
        if out is not None:
            yield close()

    order = ["shard", "page_id", "sha1", F.col("keep_id").isNull(), "url"]
    placed.sortWithinPartitions(*order).mapInArrow(write, from_arrow_schema(_STAGED)).write.parquet(f"{staging}/finished")

    def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, source = _store(staging)
        target = _store(folder)[1]
        for files in batches:
            for f in files.to_pylist():
                # A repeated task finds the file renamed already.
                if store.get_file_info(f"{source}/{f['staged']}").type == fs.FileType.File:
                    store.move(f"{source}/{f['staged']}", f"{target}/{f['file']}")
            yield files.select(FILES.names)

    finished = spark.read.schema(from_arrow_schema(_STAGED)).parquet(f"{staging}/finished")
    finished.mapInArrow(commit, from_arrow_schema(FILES)).write.parquet(f"{folder}/manifest")
    store, path = _store(staging)
    store.delete_dir(path)  # what failed attempts of this run left
    return read_manifest(spark, folder)


def _make(folder: str) -> None:
    store, path = _store(folder)
    store.create_dir(path, recursive=True)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a finished archive with their records, bytes and page ids."""
    return spark.read.schema(from_arrow_schema(FILES)).parquet(f"{folder}/manifest")


def _read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        if f"sha1:{_digest(block)}" != fields["WARC-Block-Digest"] or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('WARC-Record-ID')} is damaged")
        yield fields, block


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of an archive that :func:`write_warc` finished.

    Blocks are checked against their digests; a damaged record is an error.
    The payload is NULL for revisits, and everywhere without ``payloads``.
    payload_bytes and payload_digest are those of the full payload.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        for files in batches:
            for name in files["file"].to_pylist():
                with store.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    rows, held = [], 0
                    for fields, block in _read_records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        revisit = fields["WARC-Type"] == "revisit"
                        size = int(http.rpartition(b"Content-Length: ")[2])
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        if not revisit and (len(payload) != size or _digest(payload) != digest):
                            raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
                        url, page_id, refers = (fields.get(k) for k in ("WARC-Target-URI", "X-Page-ID", "X-Refers-To-Page-ID"))
                        if "X-URL-Base64" in fields:
                            url = base64.b64decode(fields["X-URL-Base64"]).decode()
                        rows.append(dict(zip(RECORDS.names, (
                            page_id and int(page_id), url, payload if payloads and not revisit else None,
                            size, digest, fields["WARC-Type"], refers and int(refers),
                        ), strict=True)))
                        held += len(block)
                        if held > 8 << 20 or len(rows) >= 10_000:
                            yield pa.RecordBatch.from_pylist(rows, RECORDS)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, RECORDS)

    manifest = read_manifest(spark, folder).select("file")
    # A stated number of tasks stays as it is; file names are small and would else be merged into one.
    return manifest.repartition(max(1, min(manifest.count(), READ_TASKS)), "file").mapInArrow(read, from_arrow_schema(RECORDS))
