"""Web archives of individually compressed records that share a dictionary.

Each file starts with a skippable frame that holds a Zstandard dictionary built
from the file's own records; each record is a frame of its own behind it. Spark
tasks write and read the files through the file system that their folder names.
A stored manifest lists the files of finished tasks, so that what lost or
repeated attempts leave behind is never read.
"""

from __future__ import annotations

import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: Of a file's records, so many bytes at most train its dictionary.
SAMPLE_BYTES = 2 << 20
#: A file is closed once its records have this size before compression.
FILE_BYTES = 64 << 20
#: Shorter payloads are stored again, as a revisit record would hardly be smaller.
MIN_REVISIT_BYTES = 100
#: Parts that the pages of one payload are spread over where they meet its first page.
SALTS = 32
_URL = "/:=&?~#+!$,;'@()*[]|"
_READ_BYTES = 32 << 10
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(row, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row.payload)}\r\n\r\n".encode()
    revisit = row.refers_to is not None
    block = http if revisit else http + row.payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{quote(row.id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if row.url is None else quote(row.url, safe=_URL),
        "WARC-Payload-Digest": f"sha256:{row.digest}",
        "WARC-Profile": _PROFILE if revisit else None,
        "WARC-Refers-To": f"<urn:page:{quote(row.refers_to)}>" if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """From records spread evenly over the file; None if there are too few to learn from."""
    step = 1 + sum(map(len, records)) // SAMPLE_BYTES
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records[::step])
    except zstandard.ZstdError:
        return None


def _with_scheme(spark: SparkSession, folder: str) -> str:
    """The folder as the cluster's default file system names it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    full = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return full.replace("file:/", "file:///", 1) if re.match("file:/[^/]", full) else full


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", date: str | None = None
) -> None:
    """Write one record for each page to .warc.zst files in folder, which must be new, and list them in folder/manifest.

    Of pages with equal payloads of at least MIN_REVISIT_BYTES, the one with the
    smallest id is a response; the others are revisits that refer to it. A NULL
    html is an empty payload. Other columns are left out. date: when the pages were
    fetched, by default now.
    """
    folder = _with_scheme(pages.sparkSession, folder)
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    source = source.withColumn("digest", F.sha2("payload", 256))
    known = source.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).select("id", "digest")
    # Only ids and digests meet here; a payload that many pages have is spread over SALTS parts.
    first = known.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    first = first.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    again = known.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int")).join(first, ["digest", "salt"])
    again = again.where(F.col("id") != F.col("refers_to")).select("id", "refers_to")
    rows = source.join(again, "id", "left").select(
        F.col("id").cast("string").alias("id"), "url", "payload", "digest", F.col("refers_to").cast("string").alias("refers_to")
    )

    def save(records: list[bytes]) -> pd.DataFrame:
        system, path = fs.FileSystem.from_uri(folder)
        name = f"records/{uuid.uuid4().hex}.warc.zst"
        system.create_dir(f"{path}/records", recursive=True)
        dictionary = _build_dictionary(records)
        press = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            if dictionary:
                data = dictionary.as_bytes()
                out.write(struct.pack("<II", DICTIONARY_MAGIC, len(data)) + data)
            for record in records:
                out.write(press.compress(record))
        return pd.DataFrame({"file": [name], "records": [len(records)]})

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records, size = [], 0
        for frame in frames:
            for row in frame.itertuples(index=False):
                records.append(_record(row, date))
                size += len(records[-1])
                if size >= FILE_BYTES:
                    yield save(records)
                    records, size = [], 0
        if records:
            yield save(records)

    rows.mapInPandas(write, "file string, records long").write.parquet(f"{folder}/manifest")


def iterate_records(data: io.RawIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the block of each record of an opened archive, one at a time."""
    head = data.read(8)
    dictionary = None
    if len(head) == 8 and struct.unpack("<II", head)[0] == DICTIONARY_MAGIC:
        dictionary = zstandard.ZstdCompressionDict(data.read(struct.unpack("<II", head)[1]))
    else:
        data.seek(0)
    unpack = zstandard.ZstdDecompressor(dict_data=dictionary)
    ahead = data.read(_READ_BYTES)
    while ahead:
        frame = unpack.decompressobj()
        record = frame.decompress(ahead)
        if not frame.eof:  # it goes on behind what has been read; start it again with twice as much
            more = data.read(max(_READ_BYTES, len(ahead)))
            if not more:
                raise EOFError("the last record is cut off")
            ahead += more
            continue
        ahead = frame.unused_data or data.read(_READ_BYTES)
        head, _, block = record.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield fields, block[: int(fields["Content-Length"])]


def read_archives(spark: SparkSession, folder: str, id_type: str = "long", with_payload: bool = True) -> DataFrame:
    """Read back what write_archives stored: page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload.

    payload is the stored one: NULL for revisits, and left out unless with_payload.
    Fails if a payload doesn't have the digest that its record states.
    """
    folder = _with_scheme(spark, folder)

    def number(field: str) -> str:
        return unquote(field.removeprefix("<urn:page:").removesuffix(">"))

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = fs.FileSystem.from_uri(folder)
        for name in (n for frame in frames for n in frame["file"]):
            rows, size = [], 0
            with system.open_input_file(f"{path}/{name}") as data:
                for fields, block in iterate_records(data):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    length = int(http.rpartition(b": ")[2])
                    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"]
                    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"{name}: {fields['WARC-Record-ID']} is damaged")
                    url = fields.get("WARC-Target-URI")
                    refers_to = number(fields["WARC-Refers-To"]) if kind == "revisit" else None
                    row = (number(fields["WARC-Record-ID"]), url and unquote(url), length, digest, kind, refers_to)
                    rows.append((*row, None if kind == "revisit" else payload) if with_payload else row)
                    size += len(block) * with_payload
                    if len(rows) >= 10_000 or size >= 16 << 20:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, size = [], 0
            yield pd.DataFrame(rows, columns=columns)

    schema = "page_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string"
    schema += ", payload binary" if with_payload else ""
    columns = [c.split()[0] for c in schema.split(", ")]
    files = spark.read.parquet(f"{folder}/manifest").select("file")
    found = files.repartition(max(1, files.count())).mapInPandas(read, schema)
    return found.withColumns({c: F.col(c).cast(id_type) for c in ("page_id", "refers_to")})
