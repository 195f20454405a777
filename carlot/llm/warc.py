"""WARC archives with an index, written and read back by byte ranges.

Each task writes its records to archive files of its own, one gzip member per
record, and once a file is closed emits an index row per record: file,
offset, length, URL and digest. Readers start from the index: the wanted records are sorted by
position, neighbours are joined into one range, and ranges are read in
parallel. Equal payloads of some size are stored once and revisited by the
other records.

Files go to any folder that Arrow's file systems can open. A task that is
retried writes a new file under a new name; only files named by the stored
index count. Null payloads are empty; a null id stays null.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

MIN_SHARED_BYTES = 100
FILE_BYTES = 256 << 20
RANGE_BYTES = 8 << 20
GAP_BYTES = 64 << 10
INDEX_SCHEMA = pa.schema([
    ("record_id", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
    ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])


def plan_records(pages: DataFrame) -> DataFrame:
    """``page_id, url, payload, payload_digest, record_type, refers_to`` for each row of ``page_id, url, html``.

    Of equal payloads of at least ``MIN_SHARED_BYTES`` the smallest id is the
    response (all rows of that id, if it repeats), the others revisit it. Only
    digests and ids are shuffled, not payloads, when the repeated ones fit a broadcast.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    records = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("payload_digest"))
    shared = (records.where(F.octet_length("payload") >= MIN_SHARED_BYTES).groupBy("payload_digest")
              .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    revisits = F.col("first_id").isNotNull() & ~F.equal_null("page_id", "first_id")
    return records.join(shared, "payload_digest", "left").select(
        "page_id", "url", "payload", "payload_digest", F.when(revisits, "revisit").otherwise("response").alias("record_type"),
        F.when(revisits, F.col("first_id")).alias("refers_to"))


def _record(record_id: str, row: dict) -> bytes:
    """One WARC/1.1 record as a gzip member."""
    payload = row["payload"] if row["record_type"] == "response" else b""
    fields = [("WARC-Type", row["record_type"]), ("WARC-Record-ID", f"<urn:uuid:{record_id}>"),
              ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Payload-Digest", f"sha256:{row['payload_digest']}"),
              ("Content-Type", "text/html; charset=utf-8"), ("Content-Length", str(len(payload)))]
    if row["url"] is not None:
        fields.insert(2, ("WARC-Target-URI", row["url"].replace("\r", "%0D").replace("\n", "%0A")))
    if row["record_type"] == "revisit":
        fields.insert(2, ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return gzip.compress(head.encode() + payload + b"\r\n\r\n", 4, mtime=0)


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one gzip member."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])]


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write the planned records to ``folder`` and return their index.

    The folder must be shared by all executors. The index is lazy: store it,
    since computing it again writes the archives again.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pa.fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        rows = (row for batch in batches for row in batch.to_pylist())
        row = next(rows, None)
        while row is not None:
            name, offset, index = f"{uuid.uuid4().hex}.warc.gz", 0, []
            with files.open_output_stream(f"{root}/{name}", compression=None) as out:
                while row is not None and offset < FILE_BYTES:
                    record_id = str(uuid.uuid4())
                    data = _record(record_id, row)
                    out.write(data)
                    index.append({"record_id": record_id, "file": name, "offset": offset, "length": len(data)}
                                 | {k: row[k] for k in ("page_id", "url", "record_type", "refers_to", "payload_digest")})
                    offset += len(data)
                    row = next(rows, None)
            yield pa.RecordBatch.from_pylist(index, INDEX_SCHEMA)

    return records.select("page_id", "url", "payload", "payload_digest", "record_type", "refers_to").mapInArrow(
        write, from_arrow_schema(INDEX_SCHEMA))


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The indexed records' ``record_id, record_type, payload_bytes, payload_digest`` as found in the archives.

    Records are grouped by file and block of ``RANGE_BYTES``; in a group,
    records less than ``GAP_BYTES`` apart come from one read.
    """
    spots = (index.select("record_id", "file", "offset", "length", F.floor(F.col("offset") / RANGE_BYTES).alias("block"))
             .repartition("file", "block").sortWithinPartitions("file", "offset"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pa.fs.FileSystem.from_uri(folder)
        for batch in batches:
            rows, ranges = batch.to_pylist(), []
            for row in rows:
                last = ranges[-1] if ranges else None
                if (last and last[0]["file"] == row["file"] and row["offset"] - last[-1]["offset"] - last[-1]["length"] < GAP_BYTES
                        and row["offset"] + row["length"] - last[0]["offset"] <= RANGE_BYTES):
                    last.append(row)
                else:
                    ranges.append([row])
            for together in ranges:
                start, end = together[0]["offset"], together[-1]["offset"] + together[-1]["length"]
                with files.open_input_file(f"{root}/{together[0]['file']}") as source:
                    data = source.read_at(end - start, start)
                found = []
                for row in together:
                    fields, payload = parse_record(data[row["offset"] - start:row["offset"] - start + row["length"]])
                    found.append({"record_id": fields["WARC-Record-ID"][10:-1], "record_type": fields["WARC-Type"],
                                  "payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest(),
                                  "named_digest": fields["WARC-Payload-Digest"][7:]})
                yield pa.RecordBatch.from_pylist(found)

    return spots.mapInArrow(fetch, "record_id string, record_type string, payload_bytes long, payload_digest string, named_digest string")


def resolve_revisits(index: DataFrame, read: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to``, a revisit's payload taken from its response."""
    found = index.select("record_id", "page_id", "refers_to").join(read, "record_id")
    responses = (read.where("record_type = 'response'").groupBy(F.col("payload_digest").alias("named_digest"))
                 .agg(F.first("payload_bytes").alias("shared_bytes")))
    revisits = found.where("record_type = 'revisit'").join(responses, "named_digest").select(
        "page_id", F.col("shared_bytes").alias("payload_bytes"), F.col("named_digest").alias("payload_digest"), "record_type", "refers_to")
    return found.where("record_type = 'response'").select(*revisits.columns).unionByName(revisits)
