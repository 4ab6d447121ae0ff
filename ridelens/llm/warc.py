"""Web archives (WARC 1.1) with an index that is written first and read by byte range.

``write_archives`` stores one gzip member per page and returns the index: for
every record its file, offset, length, URL and payload digest. Pages with equal
payloads are stored once; the others become ``revisit`` records that refer to
the page holding the payload. ``read_records`` takes any selection of index
rows, sorts them by place and fetches neighbouring records with one read.

Defined cases: a null payload is empty; a null URL gives the record's own id as
its target; rows that repeat a ``page_id`` are archived one by one, and one of
the largest id holds the payload; rows without a ``page_id`` are archived and
never referred to while another row has the same payload; an empty table gives
an empty index; other columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.storage import locate, make_folder, new_file

INDEX = ("page_id bigint, url string, payload_digest string, record_type string, file string, "
         "offset bigint, length bigint")
RECORDS = ("page_id bigint, url string, payload_digest string, record_type string, refers_to bigint, "
           "payload_bytes bigint, payload binary")
READ_BYTES = 8 << 20
# Stored bytes that one task reads back.
TASK_BYTES = 16 << 20
FILE_BYTES = 1 << 30
# Digits of the base-32 numbers that conv() writes, and of RFC 4648 base 32.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(data: Column) -> Column:
    """Upper-case base-32 SHA-1, the usual payload digest: five hexadecimal digits make four base-32 digits."""
    hexadecimal = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(hexadecimal, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), CONV_DIGITS, BASE32_DIGITS)


def _target(url: str | None, record_id: str) -> str:
    """The URL without characters that would break a header line."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else record_id


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record as a gzip member. A revisit keeps the HTTP headers and leaves out the payload."""
    record_id = f"urn:page:{'' if page_id is None else page_id}"
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{record_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {_target(url, record_id)}",
        "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{digest}",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _write(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, offset, name = None, 0, ""
        for batch in batches:
            rows = []
            for page_id, url, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or offset >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = new_file(folder, ".warc.gz"), 0
                    store, path = locate(name)
                    out = store.open_output_stream(path, compression=None)
                member = _record(page_id, url, payload, digest, refers_to)
                out.write(member)
                rows.append((page_id, url, digest, "response" if refers_to is None else "revisit",
                             name, offset, len(member)))
                offset += len(member)
            if rows:
                types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
                names = [field.split()[0] for field in INDEX.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
        if out is not None:
            out.close()

    return write


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Archive ``html`` by ``page_id`` and ``url`` under ``folder``; returns the index.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the largest ``page_id`` holds the payload. ``folder`` must be new and
    shared by all executors. Tasks that run again write new files; the index,
    which Spark commits as a whole, names only those of finished tasks.

    The holders are found from digests and ids alone, pre-aggregated in each
    task. They rejoin the pages in a join that Spark splits where one payload
    is very frequent.
    """
    make_folder(f"{folder}/archives")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), payload.alias("payload"))
    rows = rows.withColumn("digest", base32_sha1(F.col("payload")))
    holders = (
        rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy(F.col("digest").alias("held"))
        .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    )
    linked = rows.join(holders, F.col("digest") == F.col("held"), "left").select(
        "page_id", "url", "payload", "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder")).alias("refers_to"))
    linked.mapInArrow(_write(f"{folder}/archives"), INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def _parse(member: bytes) -> tuple:
    """Fields of one record, checked against the payload it holds."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = re.compile(r"<urn:page:(-?\d+)>")
    page, refers_to = (number.fullmatch(fields.get(k, "")) for k in ("WARC-Record-ID", "WARC-Refers-To"))
    return (page and int(page[1]), fields["WARC-Target-URI"], digest, fields["WARC-Type"],
            refers_to and int(refers_to[1]), size, payload if response else None)


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in RECORDS.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
    for batch in batches:
        places = list(zip(*(c.to_pylist() for c in batch.columns)))
        at = 0
        while at < len(places):
            name, begin, length = places[at]
            end, stop = begin + length, at + 1
            # A gap smaller than a usual record is cheaper to read than to skip.
            while (stop < len(places) and places[stop][0] == name and places[stop][1] <= end + (64 << 10)
                   and sum(places[stop][1:]) - begin <= READ_BYTES):
                end = max(end, sum(places[stop][1:]))
                stop += 1
            store, path = locate(name)
            with store.open_input_file(path) as file:
                file.seek(begin)
                data = file.read(end - begin)
            found = [_parse(data[o - begin:o - begin + n]) for _, o, n in places[at:stop]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=names)
            at = stop


def read_records(selected: DataFrame) -> DataFrame:
    """The records at the selected index rows, each checked against its digest.

    ``payload`` is null for revisits; ``payload_bytes`` and ``payload_digest``
    describe the full payload for both kinds. The index is short beside the records,
    so the number of tasks follows from the bytes that it points to.
    """
    places = selected.select("file", "offset", "length")
    tasks = (places.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES + 1
    return places.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset").mapInArrow(_fetch, RECORDS)
