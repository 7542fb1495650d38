"""Web archives (WARC 1.1): writing pages with revisit records, and splitting archives safely.

An archive can only be read from its start, since the bytes that begin a
record may also occur within a page.  To read one archive with many tasks,
every task takes a block of the file, tries each place where a record could
begin, and notes where the record there would end.  Pointer jumping from the
start of the file over these steps then tells the true records from the rest.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.token_store import open_folder
from streamtally.storage import Staging

REVISIT_BYTES = 1000
BLOCK_BYTES = 8 << 20
READ_BYTES = 1 << 20
PLAIN_MAGIC, GZIP_MAGIC = b"WARC/1.1\r\n", b"\x1f\x8b\x08"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "<urn:page:{}>"
ARCHIVES = "name string, bytes long, records long"
RECORDS = "name string, block long, at long, after long, leaves long, page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, keeper: int | None, date: str) -> bytes:
    revisit = keeper is not None and keeper != page_id
    body = HTTP if revisit else HTTP + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": PAGE.format("" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Payload-Length": len(payload),
        "WARC-Profile": PROFILE if revisit else None,
        "WARC-Refers-To": PAGE.format(keeper) if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return PLAIN_MAGIC + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, compress: bool = True) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id, url, html``) to archives in ``folder``.

    Of pages with equal content of 1000 bytes or more, the one with the
    largest id is stored in full and the others refer to it.  A null page is
    stored as an empty one.  Each file name is used once, and only files in
    the returned list of archives count, so a repeated task does no harm.
    """
    stage = Staging(pages.sparkSession, "warc")
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", html.alias("payload")).withColumn("digest", F.sha1("payload"))
    keepers = rows.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
    keepers = keepers.agg(F.max("page_id").alias("keeper"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    # Stored first, so that the join can split a page with very many copies.
    rows = rows.join(stage.save(keepers, "keepers"), "digest", "left")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        name, out, size, count = f"{uuid.uuid4().hex}.warc{'.gz' * compress}", None, 0, 0
        for row in (row for batch in batches for i in range(0, len(batch), 100) for row in batch.slice(i, 100).to_pylist()):
            if out is None:
                files.create_dir(root)
                out = files.open_output_stream(f"{root}/{name}", compression=None)
            record = _record(row["page_id"], row["url"], row["payload"], row["digest"], row["keeper"], date)
            if compress:
                packer = zlib.compressobj(1, wbits=31)
                record = packer.compress(record) + packer.flush()
            out.write(record)
            size, count = size + len(record), count + 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([size]), pa.array([count])], ["name", "bytes", "records"])

    return stage.save(rows.select("page_id", "url", "payload", "digest", "keeper").mapInArrow(write, ARCHIVES), "archives")


class _Window:
    """A growing part of a file from ``start`` on."""

    def __init__(self, file, start: int, size: int):
        self.file, self.start = file, start
        self.data = bytearray(file.read_at(size, start))

    def more(self) -> bool:
        got = self.file.read_at(READ_BYTES, self.start + len(self.data))
        self.data += got
        return bool(got)


def _plain_record(window: _Window, at: int) -> tuple[bytes, int] | None:
    """The record that begins at ``at`` and where it ends, if its length leads to a proper end."""
    while (head := window.data.find(b"\r\n\r\n", at)) < 0:
        if len(window.data) - at > READ_BYTES or not window.more():
            return None
    lengths = [x[15:].strip() for x in bytes(window.data[at:head]).split(b"\r\n") if x.lower().startswith(b"content-length:")]
    if len(lengths) != 1 or not lengths[0].isdigit():
        return None
    end = head + 4 + int(lengths[0]) + 4
    while len(window.data) < end:
        if not window.more():
            return None
    return (bytes(window.data[at:end]), end) if window.data[end - 4 : end] == b"\r\n\r\n" else None


def _gzip_record(window: _Window, at: int) -> tuple[bytes, int] | None:
    """The record in the compressed member that begins at ``at`` and where the member ends."""
    reader, parts, used = zlib.decompressobj(wbits=31), [], at
    try:
        while not reader.eof:
            if used == len(window.data) and not window.more():
                return None
            piece = bytes(window.data[used : used + (64 << 10)])
            parts.append(reader.decompress(piece))
            used += len(piece) - len(reader.unused_data)
            if not b"".join(parts[:1]).startswith(PLAIN_MAGIC[: len(parts[0])]):
                return None
    except zlib.error:
        return None
    return b"".join(parts), used


def _page(value: str | None) -> int | None:
    digits = (value or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits.lstrip("-").isdigit() else None


def _parse(record: bytes) -> dict:
    head, _, body = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    payload = body[:-4].partition(b"\r\n\r\n")[2]
    full = fields.get("WARC-Type") != "revisit"
    stated = fields.get("WARC-Payload-Digest", "").removeprefix("sha1:")
    return {
        "page_id": _page(fields.get("WARC-Record-ID")),
        "payload_bytes": len(payload) if full else int(fields.get("WARC-Payload-Length", 0)),
        "payload_digest": hashlib.sha1(payload).hexdigest() if full else base64.b32decode(stated).hex(),
        "record_type": fields.get("WARC-Type"),
        "refers_to": _page(fields.get("WARC-Refers-To")),
    }


def candidate_records(archives: DataFrame, folder: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every place where a record could begin, where that record ends, and its content's digest.

    ``leaves`` is the place beyond the block to which the records from here on
    lead, or -1 if they lead to a place where no record can begin.
    """
    blocks = archives.select("name", F.explode(F.sequence(F.lit(0), (F.col("bytes") - 1).cast("long"), F.lit(block_bytes))).alias("start"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            zipped = row["name"].endswith(".gz")
            magic, read = (GZIP_MAGIC, _gzip_record) if zipped else (PLAIN_MAGIC, _plain_record)
            found = []
            with files.open_input_file(f"{root}/{row['name']}") as file:
                window = _Window(file, row["start"], block_bytes + len(magic) - 1)
                at = window.data.find(magic)
                while 0 <= at < block_bytes:
                    if record := read(window, at):
                        found.append({"at": row["start"] + at, "after": row["start"] + record[1], **_parse(record[0])})
                    at = window.data.find(magic, at + 1)
            leaves: dict[int, int] = {}
            for x in reversed(found):
                after = x["after"]
                leaves[x["at"]] = x["leaves"] = after if after >= row["start"] + block_bytes else leaves.get(after, after if after == row["start"] + len(window.data) else -1)
                x |= {"name": row["name"], "block": row["start"] // block_bytes}
            if found:
                yield pa.RecordBatch.from_pylist(found, schema)

    kinds = {"string": pa.string(), "long": pa.int64()}
    schema = pa.schema([(n, kinds[t]) for n, t in (f.split() for f in RECORDS.split(", "))])
    # The list of blocks is tiny, so without a number Spark would read them all in one task.
    return blocks.repartition(max(1, blocks.count())).mapInArrow(scan, RECORDS)


def read_archives(archives: DataFrame, folder: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The true records of all archives: page id, payload size and digest, type, and the page referred to."""
    stage = Staging(archives.sparkSession, "warc-read")
    records = stage.save(candidate_records(archives, folder, block_bytes), "candidates")
    steps = records.where("leaves >= 0").select("name", "at", F.col("leaves").alias("to"))
    reached = archives.select("name", F.lit(0).cast("long").alias("at"))
    longest = archives.agg(F.max("bytes")).first()[0] or 0
    # Each round doubles the number of blocks that a step crosses.
    for level in range((-(-longest // block_bytes)).bit_length()):
        further = reached.join(steps, ["name", "at"]).select("name", F.col("to").alias("at"))
        reached = stage.save(reached.union(further).distinct(), f"reached-{level}")
        onward = steps.select("name", F.col("at").alias("to"), F.col("to").alias("end"))
        steps = stage.save(steps.join(onward, ["name", "to"]).select("name", "at", F.col("end").alias("to")), f"steps-{level}")
    block = F.floor(F.col("at") / block_bytes).alias("block")
    entries = reached.groupBy("name", block).agg(F.min("at").alias("entry"))

    def walk(group: pd.DataFrame) -> pd.DataFrame:
        after = dict(zip(group["at"], group["after"], strict=True))
        at, true = group["entry"].iloc[0], set()
        while at in after:
            true.add(at)
            at = after[at]
        return group[group["at"].isin(true)].drop(columns="entry")

    return records.join(entries, ["name", "block"]).select(*records.columns, "entry").groupBy("name", "block").applyInPandas(walk, RECORDS).drop("name", "block", "at", "after", "leaves")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages, written to compressed archives and read back."""
    folder = Staging(spark, "archives").path("files")
    return read_archives(write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder), folder)
