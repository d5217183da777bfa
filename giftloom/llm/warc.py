"""Writes and reads WARC 1.1 archives, with one gzip member per record and revisit records for duplicate payloads."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from itertools import islice
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from giftloom.errors import InvalidInputError
from giftloom.llm import buffers
from giftloom.llm.tables import skew_join_summary, stored
from giftloom.runtime import prefilter
from giftloom.sources.folders import Folder

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"

# The zlib wbits value that selects the gzip format, and a fast compression level.
GZIP, LEVEL = 31, 3

BUNDLE_BYTES = 2**20
READ_BYTES = 2**13
RECORDS_PER_BATCH = 1000

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "captured": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: Folder,
    captured: Column,
    min_revisit_bytes: int = 1000,
    archive_megabytes: int = 64,
) -> None:
    """Write one WARC record per ``page_id, url, html`` row to a new ``folder``, which is created atomically.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the response
    record and the rest become revisit records. ``captured`` is each page's capture time and must be deterministic.
    Each archive holds about ``archive_megabytes`` of payload.

    Null HTML is treated as empty, a null or empty URL as ``about:blank``, and a null time as the Unix epoch.
    Whitespace, control and non-ASCII characters in URLs are percent-encoded. Null ids sort lowest. Duplicate rows each
    get a record, and are all responses if their id is the largest. Other columns are used only by ``captured``.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    records = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").cast("binary").alias("url"),
        F.zeroifnull(F.unix_micros(captured.cast("timestamp"))).alias("micros"),
        payload.alias("payload"),
        F.unhex(F.sha1(payload)).alias("digest"),
    )
    revisits = _find_revisits(
        records.where(F.length("payload") >= min_revisit_bytes).drop("payload")
    )
    is_revisit = F.col("page_id").eqNullSafe(F.col("visitor")) & (
        F.col("digest") == F.col("visited")
    )
    bundles = (
        records.join(revisits, is_revisit, "left")
        .drop("visitor", "visited")
        .mapInArrow(_build_record_bundles, "value binary")
    )

    # The text writer passes bytes through unchanged and commits each task once. It appends the line separator to
    # every row, which restores the trailing zero byte stripped from each bundle.
    writer = bundles.select(F.col("value").cast("string")).write.option(
        "maxRecordsPerFile", archive_megabytes
    )
    with folder.creating() as staging_dir:
        writer.text(staging_dir.path, compression="none", lineSep="\0")
        for part_file in staging_dir.find("part-*.txt"):
            part_file.publish_as(
                staging_dir / f"{part_file.name.removesuffix('.txt')}.warc.gz"
            )


def read_archives(folder: Folder, payloads: bool = True) -> DataFrame:
    """Read response and revisit records from the ``*.warc.gz`` files in ``folder``. Each file is read by one task.

    Returns the ``archive, offset, length`` of each record's gzip member, ``record_type, url, captured, page_id,
    refers_to``, and the full payload's ``payload_bytes`` and hex SHA-1 ``payload_digest``. If ``payloads`` is true,
    responses also include their ``payload``. A corrupt record or digest mismatch raises ``InvalidInputError``.
    """
    schema = (
        RECORD_SCHEMA
        if payloads
        else RECORD_SCHEMA.remove(RECORD_SCHEMA.get_field_index("payload"))
    )

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                captures = _iter_captures(
                    path.rpartition("/")[2], memoryview(content.as_buffer())
                )
                while chunk := list(islice(captures, RECORDS_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(chunk, schema)

    files = (
        folder.spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder.path)
    )
    records = files.select("path", "content").mapInArrow(
        parse_archives, from_arrow_schema(schema)
    )
    return records.withColumn("captured", F.col("captured").try_cast("timestamp"))


def with_revisited_payloads(
    records: DataFrame, bytes_per_task: int = 64 * 2**20
) -> DataFrame:
    """Fill in each revisit's payload from a response with the same digest. ``records`` comes from ``read_archives``.

    The payload stays null if no response matches. The join is salted to handle skew: revisits of a frequent payload
    are split into buckets of about ``bytes_per_task``, and the payload is replicated to each bucket.
    """
    records = stored(records, "records")
    join_key = "payload_digest"
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").drop("payload")
    num_buckets = F.least(
        F.floor(F.zeroifnull(F.sum("payload_bytes")) / bytes_per_task) + 1, F.count("*")
    )
    revisit_stats = stored(
        revisits.groupBy(join_key).agg(
            F.count("*").alias("visits"), num_buckets.alias("shares")
        ),
        "demand",
    )

    salted_df = skew_join_summary(revisits, revisit_stats, [join_key], "visits")
    salted_df = salted_df.withColumn(
        "share", F.pmod(F.xxhash64("archive", "offset"), "shares")
    )
    payloads_df = (
        prefilter(responses.select(join_key, "payload"), revisit_stats.select(join_key))
        .dropDuplicates([join_key])
        .join(revisit_stats, join_key)
    )
    replicated_df = payloads_df.select(
        join_key,
        "payload",
        F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"),
    )
    unchanged_df = records.where(f"record_type = 'response' OR {join_key} IS NULL")
    return unchanged_df.unionByName(
        salted_df.join(replicated_df, [join_key, "share"], "left").select(
            records.columns
        )
    )


def _find_revisits(digests_df: DataFrame) -> DataFrame:
    """Return each duplicate page's id and digest with the ``original`` it revisits, without shuffling payloads."""
    digests_df = stored(digests_df, "digests")
    canonical_page = F.max(F.struct("page_id", "url", "micros")).alias("original")
    originals = digests_df.groupBy("digest").agg(
        canonical_page, F.count("*").alias("copies")
    )
    originals = stored(originals.where("copies > 1"), "originals")
    duplicates = skew_join_summary(digests_df, originals, ["digest"], "copies").where(
        "NOT page_id <=> original.page_id"
    )
    return stored(
        duplicates.selectExpr(
            "page_id AS visitor", "digest AS visited", "original"
        ).distinct(),
        "revisits",
    )


def _build_record_bundles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield bundles of compressed records, about 1 MB of payload each, with the trailing zero byte stripped."""
    for batch in buffers.split_batches_by_size(batches, "payload", BUNDLE_BYTES):
        bundle = b"".join(
            zlib.compress(_serialize_record(**row), LEVEL, GZIP)
            for row in batch.to_pylist()
        )
        # A gzip member ends with the high byte of its uncompressed size. If that is nonzero, append an empty member.
        bundle += zlib.compress(b"", LEVEL, GZIP) if bundle[-1] else b""
        yield pa.record_batch({"value": [bundle[:-1]]})


def _serialize_record(
    page_id: int | None,
    url: bytes | None,
    micros: int,
    payload: bytes,
    digest: bytes,
    original: dict | None,
) -> bytes:
    block = _serialize_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block += b"" if original else payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": _date(micros),
        "WARC-Target-URI": _encode_uri(url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "Page-ID": page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": _date(original["micros"]),
            "Refers-To-Page-ID": original["page_id"],
        }
    return _serialize_header("WARC/1.1", fields) + block + b"\r\n\r\n"


def _serialize_header(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _date(micros: int) -> str:
    return f"{np.datetime64(micros, 'us')}".removesuffix(".000000") + "Z"


def _encode_uri(url: bytes | None) -> str:
    return quote(url, string.punctuation) if url else UNKNOWN_URL


def _iter_captures(archive: str, content: memoryview) -> Iterator[dict]:
    offset = 0
    while offset < len(content):
        try:
            record, end = _decompress_gzip_member(content, offset)
            capture = _parse_record(record) if record else None
        except (zlib.error, ValueError, KeyError) as error:
            raise InvalidInputError(
                f"damaged record at byte {offset} of {archive}: {error}"
            ) from error
        if capture:
            yield capture | {
                "archive": archive,
                "offset": offset,
                "length": end - offset,
            }
        offset = end


def _decompress_gzip_member(content: memoryview, offset: int) -> tuple[bytes, int]:
    """Decompress the gzip member at ``offset`` and return its data and end offset."""
    decompressor, parts = zlib.decompressobj(GZIP), []
    while not decompressor.eof:
        if not (chunk := content[offset : offset + READ_BYTES]):
            raise ValueError("the archive ends inside it")
        parts.append(decompressor.decompress(chunk))
        offset += len(chunk)
    return b"".join(parts), offset - len(decompressor.unused_data)


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(b"\r\n\r\n")
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_record(record: bytes) -> dict | None:
    fields, block = _split_header(record)
    if (
        not record.startswith(b"WARC/")
        or block[int(fields["content-length"]) :] != b"\r\n\r\n"
    ):
        raise ValueError("its gzip member is not one whole record")
    if fields["warc-type"] not in ("response", "revisit"):
        return None
    http_headers, payload = _split_header(block[:-4])
    algorithm, _, declared_digest = (
        fields.get("warc-payload-digest", "").lower().partition(":")
    )
    digest = (
        None
        if algorithm != "sha1"
        else (
            base64.b32decode(declared_digest, True).hex()
            if len(declared_digest) == 32
            else declared_digest
        )
    )
    if fields["warc-type"] == "revisit":
        size = _parse_optional_int(http_headers.get("content-length"))
        payload = None
    elif digest in (None, computed_digest := hashlib.sha1(payload).hexdigest()):
        size, digest = len(payload), computed_digest
    else:
        raise ValueError("its payload does not match its digest")
    return {
        "record_type": fields["warc-type"],
        "url": fields["warc-target-uri"],
        "captured": fields["warc-date"],
        "page_id": _parse_optional_int(fields.get("page-id")),
        "refers_to": _parse_optional_int(fields.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_optional_int(text: str | None) -> int | None:
    return int(text) if text else None
