"""Web archives (WARC 1.1, one gzip member per record) with an index.

Writing yields the index: file, offset, length, address and digest of every
record. Reading starts from the index rows of the wanted records, sorts them by
file and offset, and fetches neighbouring records with one byte-range read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.llm.store import file_system
from stocktake.session import job_dir, saved

#: Equal payloads of at least this many bytes are stored once.
REVISIT_BYTES = 1000
#: Records with at most GAP bytes between them are read together, up to READ bytes.
GAP, READ = 64 << 10, 8 << 20
#: Archive bytes that one task reads at most, give or take a record.
TASK_BYTES = 64 << 20
#: Time of capture where none is known; the format requires one.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
RECORD_ID = "urn:page:"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def record(page_id: object, url: str | None, payload: bytes, digest: str, refers_to: object) -> bytes:
    """One record: a response with its payload, or a revisit that names the response."""
    revisit = refers_to is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{RECORD_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": UNKNOWN_DATE,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if url is not None:
        # Control characters would end the header line.
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<{RECORD_ID}{refers_to}>"
    block = HTTP if revisit else HTTP + payload
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def with_revisits(pages: DataFrame, id_col: str, payload_col: str) -> DataFrame:
    """Adds ``digest`` and ``refers_to``: the largest id with the same long payload."""
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    content = F.sha2(payload, 256)
    digests = pages.select(F.col(id_col).alias("id"), F.octet_length(payload).alias("size"), content.alias("content"))
    long = digests.filter(F.col("size") >= REVISIT_BYTES)
    newest = long.groupBy("content").agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    revisits = (long.join(newest.drop("n"), "content").filter(F.col("id") < F.col("refers_to"))
                .select("id", "content", "refers_to").distinct())
    return (pages.withColumn("digest", F.sha1(payload))
            .join(revisits, (pages[id_col] == revisits["id"]) & (content == revisits["content"]), "left").drop("id", "content"))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id",
                   url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Writes one archive per task below ``folder`` and returns the stored index.

    A payload of ``REVISIT_BYTES`` or more that several pages share is stored
    with the page of largest id; the others become revisits of it. A null
    payload is empty and a null address is left out. A row without an id is a
    response without one. A repeated row gives a repeated record, and rows that
    share an id but not the payload keep their own. A retried task writes a new file, and the index names
    only the files of the attempts that counted.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        name = f"{folder}/part-{context.partitionId():05d}-{context.taskAttemptId()}.warc.gz"
        system, path = file_system(name)
        system.create_dir(file_system(folder)[1], recursive=True)
        offset = 0
        with system.open_output_stream(path, compression=None) as archive:
            for batch in batches:
                ids, urls, payloads, digests, refers = (column.to_pylist() for column in batch.columns)
                offsets, lengths = [], []
                for row in zip(ids, urls, payloads, digests, refers):
                    page_id, url, payload, digest, refers_to = row
                    data = gzip.compress(record(page_id, url, (payload or "").encode(), digest, refers_to), 4, mtime=0)
                    archive.write(data)
                    offsets.append(offset)
                    lengths.append(len(data))
                    offset += len(data)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array([name] * len(ids), pa.string()),
                     pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64()), batch.column(3)],
                    ["id", "url", "file", "offset", "length", "digest"])

    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(payload_col).alias("payload"))
    kind = pages.schema["id"].dataType.simpleString()
    index = with_revisits(pages.withColumnRenamed("id", "page"), "page", "payload").mapInArrow(
        write, f"id {kind}, url string, file string, offset long, length long, digest string")
    return saved(index, "warc-index")


def ranges(rows: Iterable[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Sorted (file, offset, length) rows as joint reads: file, start, stop, records."""
    file, start, stop, found = None, 0, 0, []
    for name, offset, length in rows:
        if found and (name != file or offset - stop > GAP or offset + length - start > READ):
            yield file, start, stop, found
            found = []
        if not found:
            file, start = name, offset
        stop = offset + length
        found.append((offset, length))
    if found:
        yield file, start, stop, found


def read_records(index: DataFrame) -> DataFrame:
    """The records of the given index rows: id, type, refers_to, payload size and digest.

    ``index`` may hold any selection of rows of :func:`write_archives`. Sizes
    and digests are taken from the payloads read; a revisit has none of its
    own, only the ``stated_digest`` of its header. Tasks share the archives by
    bytes, not by the size of the index.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, start, stop, found in ranges(zip(*(column.to_pylist() for column in batch.columns))):
                system, path = file_system(name)
                with system.open_input_file(path) as archive:
                    data = archive.read_at(stop - start, start)
                for offset, length in found:
                    fields, payload = parse(gzip.decompress(data[offset - start:offset - start + length]))
                    own, other = (fields.get(k, "")[1 + len(RECORD_ID):-1] for k in ("WARC-Record-ID", "WARC-Refers-To"))
                    response = fields["WARC-Type"] == "response"
                    stated = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    rows.append((own or None, fields["WARC-Type"], other or None, len(payload) if response else None,
                                 hashlib.sha1(payload).hexdigest() if response else None, stated))
            names = ("id", "record_type", "refers_to", "payload_bytes", "payload_digest", "stated_digest")
            yield pa.RecordBatch.from_pylist(
                [dict(zip(names, row)) for row in rows],
                schema=pa.schema([(name, pa.int64() if name == "payload_bytes" else pa.string()) for name in names]))

    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-size // TASK_BYTES))
    ordered = (index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset")
               .sortWithinPartitions("file", "offset"))
    kind = index.schema["id"].dataType.simpleString()
    records = ordered.mapInArrow(
        read, "id string, record_type string, refers_to string, payload_bytes long, payload_digest string, stated_digest string")
    return records.withColumns({c: F.col(c).cast(kind) for c in ("id", "refers_to")})


def archive_pages(pages: DataFrame, id_col: str = "page_id") -> DataFrame:
    """Archives every page, reads all archives back and describes each page's payload.

    A revisit gets size and digest from the response it refers to.
    """
    folder = job_dir(pages.sparkSession, "warc")
    records = saved(read_records(write_archives(pages, folder, id_col)), "warc-records")
    responses = (records.filter("record_type = 'response' and payload_bytes >= " + str(REVISIT_BYTES))
                 .select(F.col("id").alias("target"), F.col("payload_bytes").alias("size"), F.col("payload_digest").alias("sha1"))
                 .distinct())
    return (records.join(responses, (F.col("refers_to") == F.col("target")) & (F.col("stated_digest") == F.col("sha1")), "left")
            .select(F.col("id").alias(id_col), F.coalesce("payload_bytes", "size").alias("payload_bytes"),
                    F.coalesce("payload_digest", "sha1").alias("payload_digest"), "record_type", "refers_to"))
