"""Tests for ZIP archive inspection. The corrupt archives are synthetic."""

import io
import zipfile
import zlib

import pytest

from closebook import cli
from closebook.queries import landing
from closebook.sources import formats
from closebook.sources.archives import inspect_archives
from closebook.sources.landing import LandingFolder
from tests.support.compare import assert_same_rows, values
from tests.support.rows import write_landing_files, landed, read_rows, build_zip

pytestmark = pytest.mark.usefixtures("scalable_plans")


def extract_members(content):
    """Yield (member number, name, bytes) for each ZIP member, with None for the bytes if it is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        yield 0, None, None
        return
    for member_no, member in enumerate(archive.infolist(), 1):
        try:
            yield member_no, member.filename, archive.read(member)
        except (zipfile.BadZipFile, zlib.error):
            yield member_no, member.filename, None


@pytest.mark.parametrize("snapshot", ["awkward_dir", "sample_dir"])
def test_inspection_matches_full_archive_extraction(spark, request, snapshot):
    folder = request.getfixturevalue(snapshot)
    first_seen = {}
    expected = []
    files = {row["path"]: row["content"] for row in read_rows(folder, "landing_files")}
    for path in sorted(path for path in files if path.lower().endswith(".zip")):
        members = list(extract_members(files[path]))
        is_loadable = all(data is not None for *_, data in members)
        for member_no, name, data in members:
            if data is None:
                expected.append(
                    (path, member_no, name, "damaged", False, None, None, None, None)
                )
                continue
            status = "records" if name.lower().endswith(".csv") else "other"
            duplicate_of = (
                first_seen[data] if data and data in first_seen else (None, None)
            )
            first_seen.setdefault(data, (path, member_no))
            line_count = len(io.BytesIO(data).readlines())
            expected.append(
                (
                    path,
                    member_no,
                    name,
                    status,
                    is_loadable,
                    len(data),
                    line_count,
                    *duplicate_of,
                )
            )
    assert {"damaged", "records"} <= {row[3] for row in expected}
    assert_same_rows(
        landing.inspect_archives(spark, folder).drop("feed").collect(), expected
    )


def test_reports_corrupt_member_and_inspects_remaining_members(
    spark, tmp_path, monkeypatch, many_partitions
):
    monkeypatch.setattr(formats, "ARCHIVE_STRETCH", 100)
    members = {
        "a.csv": "head\nfirst\n",
        "b.csv": "head\nsecond\n",
        "c.CSV": "head\r\nthird",
        "notes/": "",
        "d.csv": "",
    }
    valid_zip = build_zip(members, zipfile.ZIP_STORED)
    corrupt_path = "archives/NYSE_2022.zip"
    copy_path = "stray/NYSE_2022.ZIP"
    truncated_path = "archives/NYSE_2023.zip"
    files = {
        corrupt_path: valid_zip.replace(b"second", b"SECOND"),
        copy_path: valid_zip,
        truncated_path: valid_zip[:-30],
        "archives/LSE.zip": build_zip({}),
    }
    write_landing_files(
        tmp_path, *(landed(path, content) for path, content in files.items())
    )

    report_df = inspect_archives(LandingFolder(spark, str(tmp_path)))
    assert values(
        report_df, "path", "member_no", "status", "is_loadable", "lines", "copy_of_path"
    ) == [
        (corrupt_path, 1, "records", False, 2, None),
        (corrupt_path, 2, "damaged", False, None, None),
        (corrupt_path, 3, "records", False, 2, None),
        (corrupt_path, 4, "other", False, 0, None),
        (corrupt_path, 5, "records", False, 0, None),
        (truncated_path, 0, "damaged", False, None, None),
        (copy_path, 1, "records", True, 2, corrupt_path),
        (copy_path, 2, "records", True, 2, None),
        (copy_path, 3, "records", True, 2, corrupt_path),
        (copy_path, 4, "other", True, 0, None),
        (copy_path, 5, "records", True, 0, None),
    ]
    assert set(values(report_df.filter("feed IS NULL"), "path")) == {(copy_path,)}


def test_cli_succeeds_when_landing_folder_has_no_archives(spark, tmp_path, capsys):
    write_landing_files(tmp_path, landed("readme.txt", "nothing"))
    assert cli.main(["inspect-archives", str(tmp_path)]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 1
