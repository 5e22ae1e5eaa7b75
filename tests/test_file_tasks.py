"""Tests for reading vendor files. All corrupt text, archives and XML here are synthetic."""

import gzip
import io
import random
import re
import zipfile
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.schema import LANDING_FILES
from closebook.scratch import materialize
from closebook.sources import feeds, formats, tasks, waves
from closebook.sources.formats import XmlFormat
from closebook.sources.landing import LandingFolder, PackedLanding
from closebook.sources.waves import Wave
from tests.support.compare import get_query_plan, values
from tests.support.rows import write_landing_files, landed, build_zip

MALFORMED_XML = [
    "",
    "<S><E/>",
    "<S><E/></S>junk",
    "junk<S><E/></S>",
    "<S><E/></S><S/>",
    "<S><E/></S><S></S>",
    "<S><E></S>",
    "<S><E/></T>",
    '<S><E A="a & b"/></S>',
    '<S><E A="&nope;"/><E/></S>',
    '<S><E A="1" A="2"/></S>',
    "<S><E A=1/></S>",
    b'<S><E A="\xc9"/></S>',
    '<?xml version="1.0" encoding="nope"?><S/>',
    '<!DOCTYPE S [<!ENTITY x "y">]><S><E A="&x;"/></S>',
    '<S><E A="1"><E A="2"/></E></S>',
]
WELL_FORMED_XML = {
    "<S/>": [],
    '<S><E A="é &amp; b&#10;"/><Else A="x"/><E/><E A=""></E></S>': [
        "é & b\n",
        None,
        "",
    ],
    '\ufeff<?xml version="1.0" encoding="utf-8"?>\n<!DOCTYPE S><S v="1">\n<!-- <E A="x"/> --></S>\n': [],
    """<S><G><E\nB='"/>' A=' 007 '/></G><![CDATA[<E A="x"/>]]><E A="NULL">text</E></S >""": [
        " 007 ",
        "NULL",
    ],
    "<S>" + '<E A="1"/>' * 20_000 + "</S>": ["1"] * 20_000,
}
# Maps each input line's bytes to its expected symbol, close, rejection reason and retained raw line.
LINE_CASES = {
    b"AAA,15-Jul-2024,1,1,1,7,100": ("AAA", 7, None, None),
    "É\ufffd\rB,15-Jul-2024,1,1,1,8,100".encode(): ("É\ufffd\rB", 8, None, None),
    b"": None,
    b"C\xc9,15-Jul-2024,1,1,1,9,100": (
        "C\ufffd",
        9,
        "bad_encoding",
        "C\ufffd,15-Jul-2024,1,1,1,9,100",
    ),
    b"D,15-Jul-2024,1,1,1,6,1\xe2": (
        "D",
        6,
        "bad_number",
        "D,15-Jul-2024,1,1,1,6,1\ufffd",
    ),
    b"E,15-Jul-2024,1,1,1,5,100": ("E", 5, None, None),
}


@pytest.fixture
def inbox(spark, tmp_path):
    return LandingFolder(spark, str(tmp_path))


@pytest.fixture
def written_plans(spark, monkeypatch):
    dataframe_cls, plans = type(spark.range(0)), []
    original_write = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls,
        "write",
        property(lambda df: plans.append(get_query_plan(df)) or original_write(df)),
    )
    return plans


def read(feed, landing, listing_df=None):
    return feed.read(
        landing, feed.route(materialize(listing_df or landing.list_files()))
    )


def read_blocks(content):
    member_numbers = [
        member_no for member_no, _ in tasks.read_zip_directory(io.BytesIO(content))
    ]
    return [
        block
        for member_no in member_numbers
        for block in tasks.decompress_members(io.BytesIO(content), [member_no])
    ]


@pytest.mark.parametrize(
    "way", ["whole files", "blocks and waves", "packed", "archives"]
)
def test_all_read_modes_return_same_rows(
    inbox, snapshot_of, tmp_path, monkeypatch, configure, way
):
    lines = [b"Header", *LINE_CASES] + [*LINE_CASES] * 99
    contents = {
        "NYSE_lf": b"\n".join(lines) + b"\n",
        "NYSE_crlf": b"\r\n".join(lines) + b"\r\n",
        "NYSE_é:mark": b"\xef\xbb\xbf" + b"\r\n".join(lines),
        "NYSE_[cut] 1+1%": b"\xef\xbb\xbf" + b"\r\n".join(lines) + b"\r",
    }
    empty_contents = {
        "NYSE_empty": b"",
        "NYSE_mark": b"\xef\xbb\xbf",
        "NYSE_header": b"Header\r\n",
    }
    feed = feeds.ARCHIVES if way == "archives" else feeds.DAILY_FILES
    format_path = (
        "archives/{}.zip" if feed.is_archived else "daily files/{}.csv"
    ).format
    files = [
        landed(
            format_path(name),
            build_zip({"a.csv": content}) if feed.is_archived else content,
        )
        for name, content in (contents | empty_contents).items()
    ]
    write_landing_files(tmp_path, *files)
    if way == "blocks and waves":
        monkeypatch.setattr(waves, "FILES_PER_WAVE", 3)
        configure({"spark.sql.files.maxPartitionBytes": "997"})
    packed_landing = PackedLanding(snapshot_of(landing_files=files).read(LANDING_FILES))
    records_df = read(feed, packed_landing if way == "packed" else inbox)

    actual = values(
        records_df.filter("line_no > 0"),
        "path",
        "line_no",
        "symbol",
        "close",
        "reason",
        "line",
    )
    expected_rows = [
        (line_no, *LINE_CASES[line])
        for line_no, line in enumerate(lines, 1)
        if LINE_CASES.get(line)
    ]
    assert actual == [
        (path, *row)
        for path in sorted(map(format_path, contents))
        for row in expected_rows
    ]
    assert set(
        values(records_df.filter("line_no > 0 AND reason IS NULL"), "volume")
    ) == {(100,)}
    file_markers = values(
        records_df.filter("line_no = 0 AND member_no = 0"), "path", "reason"
    )
    assert file_markers == sorted((file["path"], None) for file in files)


@pytest.mark.parametrize("is_packed", [False, True])
def test_bulk_read_of_small_files_matches_read_by_explicit_paths(
    inbox, snapshot_of, tmp_path, monkeypatch, is_packed
):
    lines = [b"\xef\xbb\xbfHeader", *LINE_CASES, *LINE_CASES]
    contents = [
        newline.join(lines) + suffix
        for newline in (b"\n", b"\r\n")
        for suffix in (b"", b"\r", newline)
    ]
    contents += [
        b"",
        b"\xef\xbb\xbf",
        b"Header\r\n",
        b"\n" + lines[1],
        b"\xef\xbb\xbf\n" + lines[2],
    ]
    names = ("plain", "é:mark", "[cut] 1+1%", "a/_hidden/NYSE")
    small_files = {
        f"NYSE_{name}{i}.csv": content
        for name in names
        for i, content in enumerate(contents)
    }
    other_files = {
        "NYSE_large.csv": b"\r\n".join(lines * 1200),
        "NYSE_packed.csv.gz": gzip.compress(contents[0]),
    }
    files = [
        landed(f"daily files/{name}", content)
        for name, content in (small_files | other_files).items()
    ]
    write_landing_files(tmp_path, *files)
    landing = (
        PackedLanding(snapshot_of(landing_files=files).read(LANDING_FILES))
        if is_packed
        else inbox
    )
    feed = replace(feeds.DAILY_FILES, pattern=".*")
    explicit_paths = []

    def record_wave_paths(landing, listing_df):
        explicit_paths.extend(
            path.removeprefix("daily files/") for (path,) in values(listing_df, "path")
        )
        return Wave(landing, listing_df)

    monkeypatch.setattr(feeds, "Wave", record_wave_paths)
    records_df = read(feed, landing)
    assert explicit_paths == list(other_files)

    monkeypatch.setattr(waves, "FEW_FILES", len(files))
    expected_df = read(feed, landing)
    assert len(explicit_paths) == len(other_files) + len(files)
    assert records_df.dtypes == expected_df.dtypes and values(records_df) == values(
        expected_df
    )


def test_large_file_is_split_across_tasks_and_preserves_line_numbers(
    inbox, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "20000"})
    write_landing_files(
        tmp_path,
        landed(
            "manual/_NYSE.txt",
            "".join(f"AAA\t{line_no}\r\n" for line_no in range(1, 9000)),
        ),
    )
    records_df = read(feeds.MANUAL_LISTS, inbox).filter("line_no > 0")
    rows = values(records_df, "line_no", "description", "reason", "_metadata.file_name")
    assert [row[:3] for row in rows] == [
        (line_no, str(line_no), None) for line_no in range(2, 9000)
    ]
    assert len({row[3] for row in rows}) > 1


def test_text_and_xml_reads_scan_only_listed_files_natively_without_shuffle(
    inbox, tmp_path, written_plans
):
    content = "Header\nAAA,15-Jul-2024,1,1,1,1,100"
    write_landing_files(
        tmp_path,
        *(landed(f"daily files/a+b %20/NYSE_{i}.csv", content) for i in (1, 2)),
    )
    write_landing_files(
        tmp_path,
        landed("lists/exchanges.xml", '<EXCHANGES><EXCHANGE Code="NYSE"/></EXCHANGES>'),
    )
    # An invalid checksum sidecar makes Hadoop raise an error if the unlisted file is opened.
    write_landing_files(
        tmp_path,
        landed("daily files/a+b %20/.NYSE_2.csv.crc", b"crc\0\0\0\2\0\0\0\0\0"),
    )
    for feed, name in (
        (feeds.DAILY_FILES, "NYSE_1.csv"),
        (feeds.EXCHANGE_LISTS, "exchanges.xml"),
    ):
        records_df = read(
            feed, inbox, inbox.list_files().filter("NOT contains(path, 'NYSE_2')")
        )
        assert values(records_df, "line_no > 0", "reason") == [
            (False, None),
            (True, None),
        ]
        scan_plan, parse_plan = written_plans[-2:]
        assert (
            re.search(rf"InMemoryFileIndex \[[^,]*/{name}\]", scan_plan)
            and "Arrow" not in scan_plan + parse_plan
        )
        assert not re.search(
            r"\) Exchange\nInput .*(value|_Code)#", scan_plan + parse_plan
        )


@settings(deadline=None, database=None)
@given(text=st.text("a,é電\r\n"), block_bytes=st.integers(1, 12))
def test_line_numbers_do_not_depend_on_block_size(text, block_bytes):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tasks, "BLOCK_BYTES", block_bytes)
        blocks = read_blocks(build_zip({"a.csv": text}))
    actual = [
        line
        for block in blocks
        for line in enumerate(block.content.decode().split("\n"), block.first_line)
    ]
    assert [line for line in actual if line[1]] == [
        line for line in enumerate(text.split("\n"), 1) if line[1]
    ]


@pytest.mark.parametrize(
    "method",
    [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA],
)
def test_archive_corruption_never_fails_task_or_silently_corrupts_lines(method):
    valid_zip = build_zip({"a.csv": "header\n1,2\n3,4", "b.csv": "header\n5,6"}, method)
    for offset in range(len(valid_zip)):
        assert read_blocks(valid_zip[:offset]) == [tasks.LineBlock(is_damaged=True)]
        for mask in (1, 255):
            blocks = read_blocks(
                valid_zip[:offset]
                + bytes([valid_zip[offset] ^ mask])
                + valid_zip[offset + 1 :]
            )
            is_intact = {block.content for block in blocks} <= {
                b"",
                b"header\n1,2\n3,4",
                b"header\n5,6",
            }
            assert is_intact or any(block.is_damaged for block in blocks)


def test_archive_is_decompressed_in_parallel_and_rejected_if_any_member_is_corrupt(
    inbox, tmp_path, monkeypatch
):
    monkeypatch.setattr(formats, "ARCHIVE_STRETCH", 100)
    valid_zip = build_zip(
        {f"{i}.csv": f"Header\nT{i},15-Jul-2024,1,1,1,1,1" for i in range(40)},
        zipfile.ZIP_STORED,
    )
    write_landing_files(tmp_path, landed("archives/NYSE_a.zip", valid_zip))
    assert (
        len(
            set(
                values(
                    formats.decompress_archives(Wave(inbox, inbox.list_files())),
                    "spark_partition_id()",
                )
            )
        )
        > 1
    )

    write_landing_files(
        tmp_path, landed("archives/NYSE_b.zip", valid_zip.replace(b"T17,", b"X17,"))
    )
    records_df = read(feeds.ARCHIVES, inbox)
    assert values(records_df.filter("line_no > 0"), "member_no", "symbol") == [
        (i + 1, f"T{i}") for i in range(40)
    ]
    corrupt_df = records_df.filter("path LIKE '%b.zip'")
    assert values(corrupt_df, "member_no", "line_no", "reason") == [
        (0, 0, "unreadable_archive")
    ]


def test_zip_member_uses_range_reads_and_storage_errors_are_not_treated_as_corruption():
    content = build_zip(
        {f"{i}.csv": random.Random(i).randbytes(50_000) for i in range(40)}
    )

    class FakeStore:
        fetched, is_down = 0, False

        def size(self):
            return len(content)

        def read_at(self, num_bytes, offset):
            if self.is_down:
                raise OSError("connection reset")
            self.fetched += num_bytes
            return content[offset : offset + num_bytes]

    store = FakeStore()
    blocks = tasks.decompress_members(io.BufferedReader(tasks._RangedFile(store)), [8])
    assert b"".join(block.content for block in blocks) == random.Random(7).randbytes(
        50_000
    )
    assert store.fetched < len(content) / 20
    store.is_down = True
    with pytest.raises(tasks.StorageError):
        tasks.read_zip_directory(io.BufferedReader(tasks._RangedFile(store)))


def test_xml_reader_numbers_elements_and_rejects_malformed_files(inbox, tmp_path):
    write_landing_files(
        tmp_path,
        *(
            landed(f"{file_no:02}", text)
            for file_no, text in enumerate([*MALFORMED_XML, *WELL_FORMED_XML])
        ),
    )
    lines_df = XmlFormat("E", ("A",)).lines(Wave(inbox, inbox.list_files()))
    actual = values(
        lines_df,
        "int(path)",
        "line_no",
        "problem",
        "if(line_no > 0, nullif(values[0], ''), NULL)",
    )
    expected = [
        (file_no, 0, "malformed_xml", None) for file_no in range(len(MALFORMED_XML))
    ]
    for file_no, attribute_values in enumerate(
        WELL_FORMED_XML.values(), len(MALFORMED_XML)
    ):
        expected += [
            (file_no, line_no, None, text or None)
            for line_no, text in enumerate([None, *attribute_values])
        ]
    assert actual == expected
