"""Web archives in WARC files: a deterministic sharded writer and a streaming reader.

Record ids follow from the page, and records are put in the order of their ids. Every record is
compressed by itself, where its page lies. A first pass adds up compressed sizes along that order,
which shows where each file ends, so files are equally large whatever the table holds. A second pass
sends each record to the task that writes its file; compressing twice costs less than keeping a copy.
A file is written under a temporary name and renamed when complete; the manifest, written last, lists
the files that count. The same pages give the same bytes, so a repeated task replaces a file by itself.

Of equal payloads, one is stored and the others are revisit records that point to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.batches import ship_library, stored
from quarry.session import fresh_path

FILE_BYTES = 256 << 20  # compressed size of a file
STEPS = 64  # places per file at which it can end
SMALL = 1_000  # payloads below this size are always stored
DATE = "2000-01-01T00:00:00Z"


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path in it, for any store that Arrow can reach."""
    uri = re.sub(r"^file:/+", "/", path)
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


def _labelled(digest: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()


def record(page: dict, date: str) -> bytes:
    """One record with its headers. A revisit holds the HTTP header of its page, no payload."""
    revisit = page["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n"
    block = http.encode() + (b"" if revisit else page["payload"])
    fields = {
        "WARC-Type": page["record_type"], "WARC-Record-ID": f"<urn:uuid:{page['record_id']}>", "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"),
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": _labelled(page["payload_digest"]), "WARC-Block-Digest": _labelled(hashlib.sha1(block).hexdigest()),
        "Page-ID": page["page_id"],
    }
    if revisit:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "WARC-Refers-To": f"<urn:uuid:{record_id(page['refers_to'], page['payload_digest'])}>", "Refers-To-Page": page["refers_to"]}
    head = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": len(block)}).items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def record_id(*content: object) -> str:
    """The id of a page's record, from its page id and payload digest."""
    return str(uuid.UUID(hashlib.md5(":".join(map(str, content)).encode()).hexdigest()))


def records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """(fields, HTTP header, payload) of every record in a stream of uncompressed bytes. Only the
    record at hand is held."""
    buffer = bytearray()

    def fill(size: int) -> bool:
        while len(buffer) < size:
            chunk = next(chunks, b"")
            if not chunk:
                return False
            buffer.extend(chunk)
        return True

    while fill(1):
        while (end := buffer.find(b"\r\n\r\n")) < 0:
            if not fill(len(buffer) + 1):
                raise ValueError("the archive ends within a record")
        fields = dict(line.split(": ", 1) for line in buffer[:end].decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        if not fill(end + 4 + size + 4):
            raise ValueError("the archive ends within a record")
        block = bytes(buffer[end + 4:end + 4 + size])
        del buffer[:end + 8 + size]
        http, _, payload = block.partition(b"\r\n\r\n")
        if _labelled(hashlib.sha1(block).hexdigest()) != fields["WARC-Block-Digest"]:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        yield fields, http, payload


def _inflated(file: pa.NativeFile) -> Iterator[bytes]:
    """The content of a file of gzip members, a piece at a time."""
    member = zlib.decompressobj(31)
    while data := file.read(1 << 20):
        while data:
            if piece := member.decompress(data):  # the first bytes of a member may give nothing yet
                yield piece
            data = member.unused_data
            if member.eof:
                member = zlib.decompressobj(31)


def plan_records(pages: DataFrame, small: int = SMALL) -> DataFrame:
    """``pages`` (page_id, url, html) with payload, payload_bytes, payload_digest, record_type
    and refers_to. Of equal payloads of at least ``small`` bytes the one with the largest page_id
    is the response; rows that repeat its page_id are responses too."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    sized = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"payload_bytes": F.octet_length("payload").cast("bigint"), "payload_digest": F.sha1("payload")})
    large = sized.filter(F.col("payload_bytes") >= small)
    repeated = stored(large.groupBy("payload_digest", "payload_bytes")
                      .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    return (sized.join(repeated, ["payload_digest", "payload_bytes"], "left")
            .withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
            .withColumn("refers_to", F.when(revisit, F.col("original"))).drop("original"))


def packed_records(pages: DataFrame, date: str = DATE) -> DataFrame:
    """(id, bytes, record): the compressed record of every page, ready to be put in a file."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            for i in range(batch.num_rows):
                page = {name: column[i].as_py() for name, column in zip(batch.schema.names, batch.columns)}
                identity = record_id(page["page_id"], page["payload_digest"])
                packed = gzip.compress(record(page | {"record_id": identity}, date), 6, mtime=0)
                rows.append((identity, len(packed), packed))
                held += len(packed)
                if held > 8 << 20 or i == batch.num_rows - 1:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["id", "bytes", "record"])
                    rows, held = [], 0

    return plan_records(pages).mapInArrow(pack, "id string, bytes bigint, record binary")


def write_archives(pages: DataFrame, folder: str, date: str = DATE, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Writes ``pages`` (page_id, url, html) as gzipped WARC files of about ``file_bytes`` below the
    new folder ``folder`` and returns the manifest: file, records, bytes, first_record, last_record.

    Null pages have an empty payload, null URLs become about:blank, and repeated rows are
    written each, in the same file. An empty table gives an empty manifest."""
    ship_library(pages)
    spark = pages.sparkSession
    packed = packed_records(pages, date).withColumn("place", F.conv(F.substring("id", 1, 6), 16, 10).cast("bigint"))
    sizes = stored(packed.groupBy("place").agg(F.sum("bytes").alias("bytes")))
    files = 1 + (sizes.agg(F.sum("bytes")).first()[0] or 0) // file_bytes
    step = F.floor(F.col("place") * (STEPS * files) / F.lit(1 << 24))
    before = F.sum("bytes").over(Window.orderBy("step")) - F.col("bytes")
    ends = stored(sizes.groupBy(step.alias("step")).agg(F.sum("bytes").alias("bytes"))
                  .select("step", F.floor(before / file_bytes).cast("int").alias("file")))
    placed = (packed.withColumn("step", step).join(ends, "step").select("file", "id", "record")
              .repartitionById(files, "file").sortWithinPartitions("file", "id", "record"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(folder)
        store.create_dir(base, recursive=True)
        out, temporary, done, at, same, earlier = None, "", {}, None, None, 0

        def close() -> pa.RecordBatch:
            out.close()
            store.move(temporary, f"{base}/{done['file']}")
            return pa.RecordBatch.from_pylist([done])

        for batch in batches:
            for number, identity, packed in zip(*(batch.column(c) for c in ("file", "id", "record"))):
                number, identity, packed = number.as_py(), identity.as_py(), packed.as_py()
                if out and number != at:
                    yield close()
                    out = None
                earlier = earlier + 1 if same == identity else 0
                same = identity
                if earlier:  # a repeated row: its record needs an id of its own
                    identity = record_id(same, earlier)
                    packed = gzip.compress(gzip.decompress(packed).replace(same.encode(), identity.encode(), 1), 6, mtime=0)
                if out is None:
                    at = number
                    done = {"file": f"pages-{at:08d}.warc.gz", "records": 0, "bytes": 0, "first_record": identity}
                    temporary = f"{base}/_{uuid.uuid4().hex}"
                    out = store.open_output_stream(temporary, compression=None)
                out.write(packed)
                done |= {"records": done["records"] + 1, "bytes": done["bytes"] + len(packed), "last_record": identity}
        if out:
            yield close()

    fields = "file string, records bigint, bytes bigint, first_record string, last_record string"
    placed.mapInArrow(write, fields).write.parquet(f"{folder}/manifest")
    return spark.read.schema(fields).parquet(f"{folder}/manifest")


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """The records of the files in ``manifest``, a task for each file: page_id,
    url, record_type, refers_to, payload_bytes, payload_digest (hexadecimal) and payload, which
    is null for revisits. A damaged record fails the job, and so does a missing one."""
    ship_library(manifest)
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
    whole = lambda value: None if value is None else int(value)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(folder)
        for name, expected in (pair for batch in batches for pair in zip(*(batch.column(c).to_pylist() for c in ("file", "records")))):
            rows, held, found = [], 0, 0
            with store.open_input_stream(f"{base}/{name}", compression=None) as file:
                for fields, http, payload in records(_inflated(file)):
                    whole_page = fields["WARC-Type"] == "response"
                    rows.append({
                        "page_id": whole(fields.get("Page-ID")), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
                        "refers_to": whole(fields.get("Refers-To-Page")),
                        "payload_bytes": len(payload) if whole_page else int(re.search(rb"Content-Length: (\d+)", http)[1]),
                        "payload_digest": hashlib.sha1(payload).hexdigest() if whole_page
                        else base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex(),
                        "payload": payload if whole_page else None})
                    held, found = held + len(payload), found + 1
                    if held > 8 << 20 or len(rows) == 5_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            if found != expected:
                raise ValueError(f"{name} has {found} of the {expected} records in the manifest")
            yield pa.RecordBatch.from_pylist(rows, schema)

    files = manifest.select("file", "records", F.regexp_extract("file", r"(\d+)", 1).cast("int").alias("number"))
    tasks = 1 + (files.agg(F.max("number")).first()[0] or 0)
    return files.repartitionById(tasks, "number").mapInArrow(
        read, "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes every page to web archives of 32 MB and reads them back."""
    folder = fresh_path(spark, "warc")
    manifest = write_archives(spark.read.parquet(f"{root}/pages.parquet"), folder, file_bytes=32 << 20)
    return read_archives(manifest, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
