"""Web archives: writing pages as WARC files and reading them back record by record.

Every record is a gzip member of its own, so an archive can be read from any record on. Of
pages with equal content one keeps it; the others become revisit records that name it.
Archives lie in a folder that every executor can reach, under any scheme that both Spark and
Arrow open.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from ..sources.tables import read_table
from .common import stored

CHUNK = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("archive string, record_id string, type string, target_uri string, refers_to string, "
          "payload_digest string, payload_bytes long, verified boolean, payload binary")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str, uri: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One compressed record. A revisit keeps the HTTP header but not the payload."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head = [f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {' '.join(uri.split())}", f"WARC-Payload-Digest: sha1:{digest(payload)}",
            "Content-Type: application/http;msgtype=response"]
    if refers_to:
        head += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {PROFILE}"]
    else:
        block += payload
    head += [f"WARC-Block-Digest: sha1:{digest(block)}", f"Content-Length: {len(block)}"]
    pack = zlib.compressobj(1, wbits=31)
    return pack.compress("\r\n".join(["WARC/1.1", *head, "", ""]).encode() + block + b"\r\n\r\n") + pack.flush()


def write(pages: DataFrame, id_col: str, uri: str, html: str, folder: str, *, archive_bytes: int = 256 << 20,
          date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write every page to archives under ``folder``; returns their paths as ``archive``.

    NULL content is an empty payload, a NULL address an empty one. Among equal payloads the
    record of the largest id is the response; rows that repeat that very id are responses too.
    Only archives of finished tasks are returned, so the files of a lost executor or a
    repeated task never count.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.coalesce(uri, F.lit("")).alias("uri"), F.encode(F.coalesce(html, F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    # Ids and digests only; the join then carries each payload across once.
    kept = rows.groupBy("digest").agg(F.max("id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(kept, "digest", "left").select("id", "uri", "payload", F.when(F.col("id") < F.col("kept"), F.col("kept")).alias("kept"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size, paths = None, 0, []
        for batch in batches:
            for i, u, payload, k in zip(*(c for c in batch.columns)):
                if out is None or size >= archive_bytes:
                    if out is not None:
                        out.close()
                    store, at = fs.FileSystem.from_uri(folder)
                    store.create_dir(at, recursive=True)
                    paths.append(f"{folder}/{uuid.uuid4().hex}.warc.gz")
                    out, size = store.open_output_stream(f"{at}/{paths[-1].rpartition('/')[2]}", compression=None), 0
                data = record(f"urn:page:{'' if i.as_py() is None else i.as_py()}", u.as_py(), payload.as_py(),
                              f"urn:page:{k.as_py()}" if k.is_valid else None, date)
                out.write(data)
                size += len(data)
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], names=["archive"])

    return stored(rows.mapInArrow(pack, "archive string"), "archives")


def records(stream, payloads: bool = True) -> Iterator[dict]:
    """The records of one archive in order, holding one block at a time.

    Each gzip member is decompressed piece by piece; Content-Length says where the block
    ends. ``verified`` is false where the block is cut short or its digest does not match;
    after a member that is no valid gzip, reading stops.
    """
    rest = stream.read(CHUNK)
    while rest:
        unpack, data, head, need = zlib.decompressobj(wbits=31), bytearray(), None, 0
        sound = True
        while not unpack.eof:
            try:
                data += unpack.decompress(unpack.unconsumed_tail or rest, CHUNK)
            except zlib.error:
                sound = False
                break
            if not unpack.unconsumed_tail:
                rest = b"" if unpack.eof else stream.read(CHUNK)
                if not rest and not unpack.eof:
                    sound = False
                    break
            if head is None and (end := data.find(b"\r\n\r\n")) >= 0:
                head = dict(line.split(": ", 1) for line in data[:end].decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
                need = int(head.get("Content-Length", 0))
                del data[: end + 4]
        if head is None:
            return
        block = bytes(data[:need])
        http, _, payload = block.partition(b"\r\n\r\n")
        said = dict(line.split(": ", 1) for line in http.decode("latin-1").split("\r\n")[1:] if ": " in line)
        kind, label = head.get("WARC-Type"), head.get("WARC-Payload-Digest", "").removeprefix("sha1:")
        sound = sound and len(block) == need and head.get("WARC-Block-Digest") in (None, f"sha1:{digest(block)}")
        yield {
            "record_id": head.get("WARC-Record-ID", "").strip("<>"), "type": kind, "target_uri": head.get("WARC-Target-URI"),
            "refers_to": head["WARC-Refers-To"].strip("<>") if "WARC-Refers-To" in head else None, "payload_digest": label,
            "payload_bytes": len(payload) if kind == "response" else int(said.get("Content-Length", 0)),
            "verified": sound and (kind != "response" or label in ("", digest(payload))), "payload": payload if payloads else None,
        }
        if not sound and not unpack.eof:
            return
        rest = unpack.unused_data or stream.read(CHUNK)


def read(archives: DataFrame, *, payloads: bool = True) -> DataFrame:
    """All records of the archives named in column ``archive``, one task per archive."""
    names = [f.split()[0] for f in RECORD.split(", ")]
    schema = pa.schema([(n, {"payload_bytes": pa.int64(), "verified": pa.bool_(), "payload": pa.binary()}.get(n, pa.string())) for n in names])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["archive"].to_pylist():
                store, at = fs.FileSystem.from_uri(archive)
                held, size = [], 0
                with store.open_input_stream(at, compression=None) as stream:
                    for r in records(stream, payloads):
                        held.append(r | {"archive": archive})
                        size += len(r["payload"] or b"") + 500
                        if size > 4 * CHUNK:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    return archives.select("archive").repartition(max(1, archives.count())).mapInArrow(unpack, RECORD)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all crawled pages and list what the archives hold: a round trip that proves
    them readable and shows which pages repeat others."""
    pages = read_table(spark, root, "pages")
    archives = write(pages, "page_id", "url", "html", fresh_dir(spark, "warc"))
    number = lambda c: F.regexp_extract(c, r"(-?[0-9]+)$", 1).try_cast("long")
    return read(archives, payloads=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        number("refers_to").alias("refers_to"), "verified")
