"""Readers that convert each vendor file format into numbered records.

``lines`` returns a batch's listing columns plus ``member_no``, ``member``, ``line_no``, ``line``, ``values`` and
``problem``. Each file and archive member also gets a status row at line 0, where ``problem`` holds the read error,
if any. An unreadable file produces only its status row.
"""

import re
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.scratch import materialize_with_metrics
from closebook.sources import tasks
from closebook.sources.waves import Wave

UNREADABLE_ARCHIVE = "unreadable_archive"
MALFORMED_XML = "malformed_xml"
# Archive split size in bytes. Members that start in the same split are assigned to the same task.
ARCHIVE_STRETCH = 1 << 20

_NO_MEMBER_EXPRS = ("0 AS member_no", "string(NULL) AS member")
# Splitting would replace invalid UTF-8 bytes, so round-trip such content through Latin-1 to preserve them.
_LATIN1_LINES_SQL = r"transform(split(decode(content, 'ISO-8859-1'), '\n'), line -> string(encode(line, 'ISO-8859-1')))"
_LINES_SQL = rf"if(is_valid_utf8(string(content)), split(string(content), '\n'), {_LATIN1_LINES_SQL})"


@dataclass(frozen=True)
class TextFormat:
    """Delimited UTF-8 text with one header line, no quoting, and LF or CRLF line endings."""

    delimiter: str = ","

    def lines(self, batch: Wave) -> DataFrame:
        lines_df = batch.scan("text", "value string", lineSep="\n").selectExpr(
            "*", *_NO_MEMBER_EXPRS
        )
        return _union_file_rows(batch, self._records(lines_df))

    def fetched_lines(self, files: DataFrame) -> DataFrame:
        """Return the same rows as ``lines`` for a listing that already includes each file's ``content``."""
        lines_df = files.selectExpr(
            "*", f"posexplode(concat(array(''), {_LINES_SQL})) AS (offset, value)"
        )
        listing_columns = files.drop("content").columns
        return self._records(
            lines_df.selectExpr(
                *listing_columns,
                "bigint(offset) AS line_no",
                "value",
                *_NO_MEMBER_EXPRS,
            )
        )

    def _records(self, lines: DataFrame) -> DataFrame:
        """Decode each raw line in ``value`` (its bytes up to the LF) and split it on the delimiter."""
        strip_cr_expr = r"if(endswith(line, '\r'), left(line, length(line) - 1), line)"
        decoded_df = lines.filter("line_no != 1").selectExpr(
            "*",
            "make_valid_utf8(value) AS line",
            "if(is_valid_utf8(value), NULL, 'bad_encoding') AS problem",
        )
        records_df = decoded_df.filter(
            r"value NOT IN ('', '\r') OR line_no = 0"
        ).withColumn("line", F.expr(strip_cr_expr))
        return records_df.drop("value").withColumn(
            "values", F.split("line", re.escape(self.delimiter))
        )


@dataclass(frozen=True)
class ZippedTextFormat(TextFormat):
    """Delimited text in the ``.csv`` members of ZIP archives. One corrupt member makes the whole archive unreadable."""

    def lines(self, batch: Wave) -> DataFrame:
        blocks_df, metrics = materialize_with_metrics(
            decompress_archives(batch),
            damaged="collect_set(if(is_damaged, file_no, NULL))",
        )
        valid_df = blocks_df.filter(f"NOT {_file_no_predicate(metrics['damaged'])}")
        lines_df = valid_df.selectExpr(
            "*", f"posexplode({_LINES_SQL}) AS (offset, value)"
        )
        lines_df = lines_df.selectExpr(
            "file_no", "member_no", "member", "first_line + offset AS line_no", "value"
        )
        return _union_file_rows(
            batch, self._records(lines_df), metrics["damaged"], UNREADABLE_ARCHIVE
        )


def decompress_archives(archives: Wave) -> DataFrame:
    """Decompress archive members into blocks of lines. Each task fetches only the members assigned to it."""
    return distribute_members(archives.locations(), archives.tasks).mapInArrow(
        tasks.inflate_members, tasks.BLOCK_COLUMNS
    )


def distribute_members(archives_df: DataFrame, parts: int) -> DataFrame:
    """List the members of archives (``file_no``, ``location``), hashed by archive split into ``parts`` partitions."""
    members_df = archives_df.mapInArrow(tasks.list_members, tasks.MEMBER_COLUMNS)
    partitioned_df = members_df.repartition(
        parts, "file_no", F.expr(f"starts_at div {ARCHIVE_STRETCH}")
    )
    return partitioned_df.sortWithinPartitions("file_no", "location", "member_no")


@dataclass(frozen=True)
class XmlFormat:
    """UTF-8 XML with one sequentially numbered record per ``tag`` element. ``line`` holds its attributes as XML.

    Spark's XML source reads element by element and is lenient, so a streaming parser validates each file first.
    A file is also considered malformed if Spark doesn't find all of its elements, for example when they are nested.
    """

    tag: str
    attributes: tuple[str, ...]

    def lines(self, batch: Wave) -> DataFrame:
        counts_df = batch.locations().mapInArrow(
            partial(tasks.count_elements, tag=self.tag), tasks.ELEMENT_COLUMNS
        )
        expected_counts = dict(counts_df.collect())
        columns = [f"_{name}" for name in self.attributes]
        elements_df = batch.scan(
            "xml",
            ", ".join(f"{name} string" for name in columns),
            without={
                file_no for file_no, count in expected_counts.items() if not count
            },
            rowTag=self.tag,
            ignoreSurroundingSpaces="false",
            mode="DROPMALFORMED",
        )
        actual_counts = dict(elements_df.groupBy("file_no").count().collect())
        malformed_files = [
            file_no
            for file_no, count in expected_counts.items()
            if count != actual_counts.get(file_no, 0)
        ]
        line = F.to_xml(F.struct(*columns), {"rowTag": self.tag})
        records_df = elements_df.filter(
            f"NOT {_file_no_predicate(malformed_files)}"
        ).withColumns({"line": line, "values": F.array(*columns)})
        return _union_file_rows(
            batch,
            records_df.drop(*columns).selectExpr("*", *_NO_MEMBER_EXPRS),
            malformed_files,
            MALFORMED_XML,
        )


def _file_no_predicate(file_nos: Collection[int]) -> str:
    return f"file_no IN ({', '.join(map(str, file_nos))})" if file_nos else "false"


def _union_file_rows(
    batch: Wave,
    records_df: DataFrame,
    unreadable_files: Collection[int] = (),
    problem: str = "",
) -> DataFrame:
    problem_expr = (
        f"if({_file_no_predicate(unreadable_files)}, '{problem}', NULL) AS problem"
    )
    status_df = batch.files.selectExpr(
        *batch.columns, *_NO_MEMBER_EXPRS, "0L AS line_no", problem_expr
    )
    return batch.with_listing(records_df).unionByName(
        status_df, allowMissingColumns=True
    )


Format = TextFormat | XmlFormat
