"""WARC read and write tests. All pages and archives, valid and corrupt, are synthetic."""

import base64
import gzip
import hashlib
import re
import shutil
import zlib

import duckdb
import pytest

from closebook.llm import queries, warc
from tests.llm.corpus import with_conflicting_columns
from tests.support.compare import assert_same_rows, get_query_plan, values

PAGES_SCHEMA = "page_id long, url string, html string"
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n\0"
ROWS = [
    (9, "http://a.example/9", "<p>twice</p>"),
    (2, "http://a.example/ 2\r\nWARC-Type: x", "<p>twice</p>"),
    (3, None, None),
    (4, "http://é.example/4", ""),
    (5, "", WARC_LIKE_PAYLOAD),
    *(
        (page_id, f"http://a.example/{page_id}", "Not found")
        for page_id in range(100, 200)
    ),
]


def split_gzip_members(archive):
    """Yield each decompressed gzip member without parsing WARC headers, as an index-based reader would."""
    data = archive.read_bytes()
    while data:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(data)
        assert decompressor.eof
        data = decompressor.unused_data


def build_external_record(record_type, number, block, digest_header=""):
    header = (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <urn:x:{number}>\r\n"
        f"WARC-Date: 2020-01-0{number}T00:00:00Z\r\nWARC-Target-URI: http://b.example/{number}\r\n"
        f"{digest_header}Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def test_archived_pages_matches_reference_sql(spark, tmp_path, many_partitions):
    pages = with_conflicting_columns(
        spark.createDataFrame(ROWS, PAGES_SCHEMA), "digest", "payload", "original"
    )
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    connection = duckdb.connect()
    connection.read_parquet(str(tmp_path / "pages.parquet/*.parquet")).create("pages")
    expected = connection.execute(queries.ARCHIVED_PAGES_SQL).fetchall()
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)).collect(), expected)


def test_archives_conform_to_warc_format(spark, tmp_path):
    warc.write_archives(
        warc.pages_to_captures(spark.createDataFrame(ROWS, PAGES_SCHEMA)),
        str(tmp_path / "out"),
        min_revisit_bytes=1,
    )
    records = {}
    for archive in (tmp_path / "out").glob("*.warc.gz"):
        for index, member in enumerate(split_gzip_members(archive)):
            header, block = member.removesuffix(b"\r\n\r\n").split(b"\r\n\r\n", 1)
            fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
            assert header.startswith(b"WARC/1.1\r\n") and int(
                fields["Content-Length"]
            ) == len(block)
            assert (
                fields["WARC-Block-Digest"]
                == "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()
            )
            assert (fields["WARC-Type"] == "warcinfo") == (index == 0) and fields[
                "WARC-Record-ID"
            ] not in records
            records[fields["WARC-Record-ID"]] = fields | {"block": block}
    revisits = [
        record for record in records.values() if record["WARC-Type"] == "revisit"
    ]
    assert len(revisits) == 100
    for revisit in revisits:
        original = records[revisit["WARC-Refers-To"]]
        assert revisit["block"].endswith(b"\r\n\r\n") and original["block"].startswith(
            revisit["block"]
        )
        assert original["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"]
        assert original["WARC-Target-URI"] == revisit["WARC-Refers-To-Target-URI"]


def test_payloads_round_trip_including_large_duplicate_and_null_id_pages(
    spark, tmp_path
):
    rows = [*ROWS, ROWS[0], ROWS[1], (None, "http://a.example/", "<p>twice</p>")]
    large_page_df = spark.range(1, numPartitions=1).selectExpr(
        "1L", "'http://a.example/huge'", "repeat('ab', 9000000)"
    )
    captures = warc.pages_to_captures(
        spark.createDataFrame(rows, PAGES_SCHEMA).union(large_page_df)
    )
    warc.write_archives(captures, str(tmp_path / "out"))
    columns = "page_id", "md5(payload)", "string(http_head)"
    assert values(warc.read_captures(spark, str(tmp_path / "out")), *columns) == values(
        captures, *columns
    )
    duplicates_df = warc.read_index(spark, str(tmp_path / "out")).filter(
        "payload_bytes = 12"
    )
    assert values(duplicates_df, "page_id", "refers_to") == [
        (2, None),
        (2, None),
        (9, 2),
        (9, 2),
        (None, None),
    ]


def test_external_archives_are_resolved_and_deduplicated(spark, tmp_path):
    http_head = b"HTTP/1.1 200 OK\nServer: x\n\n"
    payload = b"\xff\x00binary"
    digest_header = (
        f"WARC-Payload-Digest: SHA-1:{hashlib.sha1(payload).hexdigest()}\r\n"
    )
    (source_dir := tmp_path / "in").mkdir()
    (source_dir / "b.warc.gz").write_bytes(
        gzip.compress(
            build_external_record("revisit", 3, http_head, digest_header)
            + build_external_record("request", 4, b"GET /")
        )
    )
    with pytest.raises(ValueError, match="urn:x:3"):
        warc.read_captures(spark, str(source_dir))

    (source_dir / "a.warc").write_bytes(
        build_external_record("response", 1, http_head + payload)
        + build_external_record("response", 2, http_head + payload)
    )
    warc.write_archives(
        warc.read_captures(spark, str(source_dir)), str(tmp_path / "out")
    )
    index = warc.read_index(spark, str(tmp_path / "out"))
    assert values(index, "record_type", "payload_bytes") == [
        ("response", 8),
        ("revisit", 8),
        ("revisit", 8),
    ]
    assert values(index, "url", "date") == [
        (f"http://b.example/{number}", f"2020-01-0{number}T00:00:00Z")
        for number in (1, 2, 3)
    ]
    assert index.filter("record_id LIKE '<urn:x%'").isEmpty()


@pytest.mark.parametrize(
    "content",
    [
        build_external_record("response", 1, b"payload")[:-6],
        build_external_record(
            "response", 1, b"x", f"WARC-Block-Digest: sha1:{'A' * 32}\r\n"
        ),
    ],
)
def test_corrupt_record_fails_job(spark, tmp_path, content):
    (tmp_path / "a.warc").write_bytes(content)
    with pytest.raises(Exception, match="cut off or altered"):
        warc.read_records(spark, str(tmp_path)).collect()


def test_empty_input(spark, tmp_path):
    warc.write_archives(
        warc.pages_to_captures(spark.createDataFrame([], PAGES_SCHEMA)),
        str(tmp_path / "out"),
    )
    assert warc.read_index(spark, str(tmp_path / "out")).collect() == []


def test_large_partition_is_split_into_size_limited_archives(spark, tmp_path):
    columns = (
        "id AS page_id",
        "'http://a.example/' AS url",
        "md5(string(id % 400)) AS html",
    )
    captures = warc.pages_to_captures(
        spark.range(600, numPartitions=1).selectExpr(*columns)
    )
    warc.write_archives(captures, str(tmp_path / "out"), archive_bytes=64_000)
    archives = list((tmp_path / "out").glob("*.warc.gz"))
    assert (
        len(archives) > 3
        and max(archive.stat().st_size for archive in archives) <= 64_000
    )
    for archive in archives:
        warcinfo, *records = split_gzip_members(archive)
        [warcinfo_id] = re.findall(rb"warcinfo\r\nWARC-Record-ID: (\S+)", warcinfo)
        assert all(b"WARC-Warcinfo-ID: " + warcinfo_id in record for record in records)
    restored = warc.read_captures(spark, str(tmp_path / "out"))
    assert values(restored, "page_id", "payload") == values(
        captures, "page_id", "payload"
    )


@pytest.mark.parametrize("is_shuffled", [False, True])
def test_write_with_many_revisits_does_not_shuffle_payloads(
    spark, tmp_path, many_partitions, monkeypatch, is_shuffled
):
    columns = (
        "id AS page_id",
        "'http://a.example/' AS url",
        "string(id % 3 * (id % 100)) AS html",
    )
    spark.range(900, numPartitions=4).selectExpr(*columns).write.parquet(
        str(tmp_path / "pages")
    )
    pages = spark.read.parquet(str(tmp_path / "pages"))
    original_write, plans = type(pages).write.fget, []
    monkeypatch.setattr(
        type(pages),
        "write",
        property(lambda df: plans.append(get_query_plan(df)) or original_write(df)),
    )
    warc.write_archives(
        warc.pages_to_captures(pages.repartition(3) if is_shuffled else pages),
        str(tmp_path / "out"),
    )
    assert not re.search(
        r"Exchange\nInput .*payload#.*\nArguments: hash", "".join(plans)
    )
    index = warc.read_index(spark, str(tmp_path / "out"))
    num_distinct = pages.select("html").distinct().count()
    assert values(index.groupBy("record_type").count()) == [
        ("response", num_distinct),
        ("revisit", 900 - num_distinct),
    ]


def test_read_rejects_incomplete_output_and_ignores_orphan_files(spark, tmp_path):
    output_dir = tmp_path / "out"
    warc.write_archives(
        warc.pages_to_captures(spark.createDataFrame(ROWS, PAGES_SCHEMA).coalesce(2)),
        str(output_dir),
    )
    archive = min(output_dir.glob("*.warc.gz"))
    (output_dir / "part-000000-0002.warc.gz").write_bytes(archive.read_bytes())
    assert warc.read_records(spark, str(output_dir)).count() == len(ROWS)
    for missing_file, expected_error in (
        (archive, "manifest"),
        (output_dir / "_COMPLETE", "did not finish"),
    ):
        copy_dir = shutil.copytree(
            output_dir,
            tmp_path / expected_error,
            ignore=shutil.ignore_patterns(missing_file.name),
        )
        with pytest.raises(ValueError, match=f"{expected_error}\\.$"):
            warc.read_records(spark, str(copy_dir))
