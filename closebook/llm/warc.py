"""Read and write web archives (WARC 1.1, ISO 28500) with deduplicated payloads.

Among captures with the same payload, the first is a ``response`` record and the rest are ``revisit`` records that
reference it. Only headers are shuffled by digest, both when selecting responses and when resolving revisits.
To deduplicate existing archives, load them with ``read_captures`` and call ``write_archives`` with a new folder.

A *captures* DataFrame has ``page_id``, ``url``, ``date`` (ISO 8601 string), ``http_head`` and ``payload`` (bytes).
"""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from closebook.filesystem import Location
from closebook.llm.raw_files import read_raw_files, write_raw_files
from closebook.operators.skew import lookup_join
from closebook.scratch import materialize, materialize_with_metrics, scratch_path
from closebook.stores import get_filesystem

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_ROWS, _BATCH_BYTES = 256, 4 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)


def pages_to_captures(pages: DataFrame) -> DataFrame:
    """Convert ``page_id``, ``url`` and ``html`` to captures. The payload is the UTF-8 HTML, or empty if it is null."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    head_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    return pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.lit(None).cast("string").alias("date"),
        F.format_string(head_template, F.length(payload))
        .cast("binary")
        .alias("http_head"),
        payload.alias("payload"),
    )


def write_archives(
    captures: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 27,
) -> None:
    """Write one record per capture to ``.warc.gz`` files in a new folder, regenerating ids, digests and lengths.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the capture with the smallest ``page_id`` becomes the
    response and the rest become revisits. Each record is a separate gzip member, allowing random access by an index.
    Regardless of partition size, an archive stays within ``archive_bytes`` unless a single record exceeds that
    limit. Each archive starts with a ``warcinfo`` record.

    Payloads are never shuffled. Revisit headers are staged separately, partitioned by input file, and each task loads
    those for the files it reads. Captures that don't come directly from a file scan are materialized to scratch first.

    A null payload defaults to empty, a null date to the current time and a null ``http_head`` to a bare 200 status
    line. A null URL omits the target URI. Rows that tie for the smallest id or have a null id are all written as
    responses. Extra columns are ignored, and empty input produces a folder with no captures.
    """
    rows, headers = _trace_input_files(
        captures, min_revisit_bytes
    ) or _trace_input_files(
        materialize(_select_capture_columns(captures)), min_revisit_bytes
    )
    first_capture = F.min(
        F.when(F.isnotnull("page_id"), F.struct("page_id", "url", "date"))
    ).alias("original")
    originals = materialize(
        headers.groupBy("digest")
        .agg(first_capture, F.count("*").alias("uses"))
        .where("uses > 1")
    )
    duplicates = lookup_join(headers, originals, "digest", "page_id").where(
        "page_id != original.page_id"
    )
    revisits_path = str(
        Location(rows.sparkSession, scratch_path(rows.sparkSession, "revisits"))
    )
    duplicates.select("page_id", "digest", "original", "input").hint(
        "rebalance", "input"
    ).write.parquet(revisits_path, partitionBy="input")
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_raw_files(
        rows,
        folder,
        ".warc.gz",
        partial(_serialize_partition, uuid.uuid4(), now, revisits_path, archive_bytes),
    )


def _select_capture_columns(captures: DataFrame, *extra_cols: Column) -> DataFrame:
    return captures.select(
        "page_id",
        "url",
        "date",
        "http_head",
        F.expr("coalesce(payload, X'') AS payload"),
        *extra_cols,
    )


def _trace_input_files(
    captures: DataFrame, min_bytes: int
) -> tuple[DataFrame, DataFrame] | None:
    """Return captures with an ``input`` file hash, plus materialized headers, or None if not a direct file scan."""
    if not captures.inputFiles():
        return None
    try:
        rows = _select_capture_columns(
            captures,
            F.xxhash64(captures.metadataColumn("_metadata").file_path).alias("input"),
        )
        headers = rows.where(F.length("payload") >= min_bytes).selectExpr(
            "unhex(sha1(payload)) AS digest",
            "page_id",
            "url",
            "date",
            "input",
            "input_file_name() = '' AS has_moved",
        )
    except AnalysisException:
        return None
    headers, metrics = materialize_with_metrics(headers, moved="count_if(has_moved)")
    return None if metrics["moved"] else (rows, headers)


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read response and unresolved revisit records from the ``.warc`` and ``.warc.gz`` files under a folder.

    Each task loads one archive of at most 2 GB at a time. A truncated or corrupt record fails the job. Response digests
    are recomputed rather than trusted. Records from other writers get a ``page_id`` hashed from their record id.
    Raises ValueError if ``write_archives`` didn't finish writing the folder or one of its archives is missing.
    """
    files = read_raw_files(spark, folder, "*.{warc,warc.gz}")
    return files.mapInArrow(
        partial(_parse_archives, payloads), from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to the response with the same digest and the smallest ``page_id``, across all archives.

    A revisit inherits that response's ``payload_bytes`` and, if ``records`` has the column, its ``payload``.
    ``refers_to`` is set to the response's ``page_id``. All three are null if no response matches the digest.
    """
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    is_revisit = F.col("record_type") == "revisit"
    first_id = F.min_by(
        "record_id", F.when(~is_revisit, F.struct(F.isnull("page_id"), "page_id"))
    ).alias("record_id")
    original_ids = records.groupBy("payload_digest").agg(
        first_id, F.bool_or(is_revisit).alias("is_revisited")
    )
    referenced = records.where(~is_revisit).join(
        materialize(original_ids.where("is_revisited")),
        original_ids.columns[:2],
        "semi",
    )
    first_response = F.min(F.struct("page_id", *payload_cols)).alias("original")
    originals = materialize(referenced.groupBy("payload_digest").agg(first_response))

    revisits = lookup_join(
        records.where(is_revisit), originals, "payload_digest", "record_id", "left"
    )
    inherited_cols: dict[str, Column] = {
        name: F.col("original")[name] for name in payload_cols
    }
    resolved = revisits.withColumns(
        {**inherited_cols, "refers_to": F.col("original.page_id")}
    ).drop("original")
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's record headers, without their content, and resolve revisits."""
    return resolve_revisits(
        materialize(
            read_records(spark, folder, payloads=False).drop("http_head", "payload")
        )
    )


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's captures with full payloads. Raises ValueError if a revisit has no matching response."""
    resolved = resolve_revisits(materialize(read_records(spark, folder)))
    if orphan := resolved.where("payload_bytes IS NULL").select("record_id").first():
        raise ValueError(
            f"No response in {folder} holds the payload of revisit {orphan.record_id}."
        )
    return resolved.select("page_id", "url", "date", "http_head", "payload")


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _sha1(content: bytes) -> str:
    return _base32(hashlib.sha1(content).digest())


def _escape_uri(url: str | None) -> str | None:
    """Percent-encode spaces and control characters, which would break a header line."""
    return url and re.sub(r"[\x00-\x20\x7F]", lambda match: quote(match[0]), url)


def _compress_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize one WARC record as a gzip member."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{_sha1(block)}",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block), wbits=31
    )


def _record_id(run: uuid.UUID, *key_parts: object) -> str:
    return f"<{uuid.uuid5(run, repr(key_parts)).urn}>"


def _build_warcinfo_record(warcinfo_id: str, now: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": warcinfo_id,
        "WARC-Date": now,
        "Content-Type": "application/warc-fields",
    }
    return _compress_record(
        fields, b"software: closebook\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_capture_record(
    run: uuid.UUID, now: str, warcinfo_id: str, row: dict
) -> bytes:
    """Build a revisit record if the row has an ``original``, and a response record otherwise."""
    original = row["original"]
    http_head = row["http_head"] or b"HTTP/1.1 200 OK\r\n\r\n"
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(run, row["page_id"], row["url"], row["digest"]),
        "WARC-Warcinfo-ID": warcinfo_id,
        "WARC-Date": row["date"] or now,
        "WARC-Target-URI": _escape_uri(row["url"]),
        "WARC-Page-ID": "" if row["page_id"] is None else row["page_id"],
        "WARC-Payload-Digest": f"sha1:{_base32(row['digest'])}",
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _compress_record(fields, http_head + row["payload"])
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            run, original["page_id"], original["url"], row["digest"]
        ),
        "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
        "WARC-Refers-To-Date": original["date"] or now,
        "WARC-Truncated": "length",
    }
    return _compress_record(fields | revisit_fields, http_head)


def _find_original_headers(
    revisits: str, input_file: int
) -> dict[tuple[int, bytes], dict]:
    """Load the original response header for each revisit in an input file, keyed by (page_id, digest)."""
    filesystem, path = get_filesystem(f"{revisits}/input={input_file}")
    files = filesystem.get_file_info(FileSelector(path, allow_not_found=True))
    tables = (
        pq.ParquetFile(file.path, filesystem=filesystem).read()
        for file in files
        if file.extension == "parquet"
    )
    return {
        (row["page_id"], row["digest"]): row["original"]
        for table in tables
        for row in table.to_pylist()
    }


def _serialize_partition(
    run: uuid.UUID,
    now: str,
    revisits: str,
    archive_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, bytes]]:
    """Yield (archive number, compressed record) for each capture in a partition."""
    load_originals = lru_cache(maxsize=1)(partial(_find_original_headers, revisits))
    chunks = (
        batch.slice(start, _BATCH_ROWS)
        for batch in batches
        for start in range(0, len(batch), _BATCH_ROWS)
    )
    archive_number = 0
    remaining_bytes = 0
    warcinfo_id = ""
    for row in chain.from_iterable(chunk.to_pylist() for chunk in chunks):
        row["digest"] = hashlib.sha1(row["payload"]).digest()
        row["original"] = load_originals(row["input"]).get(
            (row["page_id"], row["digest"])
        )
        record = _build_capture_record(run, now, warcinfo_id, row)
        if len(record) > remaining_bytes:
            archive_number = archive_number + 1
            remaining_bytes = archive_bytes
            warcinfo_id = _record_id(
                run, TaskContext.get().partitionId(), archive_number
            )
            record = _build_warcinfo_record(warcinfo_id, now) + _build_capture_record(
                run, now, warcinfo_id, row
            )
        remaining_bytes -= len(record)
        yield archive_number, record


def _split_records(
    archive: str, content: pa.Buffer
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    raw = pa.BufferReader(content)
    stream = io.BufferedReader(
        gzip.GzipFile(fileobj=raw, mode="rb") if archive.endswith(".gz") else raw
    )
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(
                f"{archive} has {line[:40]!r} where a record should start."
            )
        fields, name = {}, ""
        while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
            if line[0] in " \t" and name:
                fields[name] += " " + line.strip(" \t")
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip(" \t")
        length = int(fields.get("content-length", -1))
        block = stream.read(max(length, 0))
        if len(block) != length or _parse_sha1_digest(
            fields, "warc-block-digest"
        ) not in (None, _sha1(block)):
            raise ValueError(
                f"Record {fields.get('warc-record-id')} of {archive} is cut off or altered."
            )
        yield fields, block


def _parse_sha1_digest(fields: dict[str, str], name: str) -> str | None:
    """Return a header's SHA-1 digest in base32 (some writers use hex), or None if it uses another algorithm."""
    algorithm, _, value = fields.get(name, "").partition(":")
    if algorithm.lower() not in ("sha1", "sha-1"):
        return None
    return _base32(bytes.fromhex(value)) if len(value) == 40 else value.upper()


def _describe(
    archive: str, fields: dict[str, str], block: bytes, payloads: bool
) -> dict:
    payload_start = (
        re.search(rb"\r?\n\r?\n|\Z", block).end() if block.startswith(b"HTTP/") else 0
    )
    payload = block[payload_start:]
    is_response = fields["warc-type"] == "response"
    record_id = fields.get("warc-record-id", "")
    page_id = fields.get("warc-page-id")
    if page_id is None:
        page_id = int.from_bytes(hashlib.sha1(record_id.encode()).digest()[:8]) >> 1
    return {
        "archive": archive,
        "record_id": record_id,
        "record_type": fields["warc-type"],
        "page_id": None if page_id == "" else int(page_id),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "payload_digest": (
            _sha1(payload)
            if is_response
            else _parse_sha1_digest(fields, "warc-payload-digest")
        ),
        "payload_bytes": len(payload) if is_response else None,
        "http_head": block[:payload_start],
        "payload": payload if payloads and is_response else None,
    }


def _parse_archives(
    payloads: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for archive, content in zip(batch["path"].to_pylist(), batch["content"]):
            for fields, block in _split_records(archive, content.as_buffer()):
                if fields.get("warc-type") in ("response", "revisit"):
                    rows.append(_describe(archive, fields, block, payloads))
                    buffered_bytes += len(block) + len(archive)
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
