"""Vendor feed definitions: the landing folder, record layouts and staging table of each feed.

To route other exchanges, pass a modified copy: ``dataclasses.replace(DAILY_FILES, routes={...})``.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebook import schema
from closebook.background import BackgroundExecutor
from closebook.filesystem import read_parquet
from closebook.functions import paths
from closebook.schema import MAX_TEXT_LENGTH, PRICES, Table
from closebook.scratch import scratch_path, scratch_scope
from closebook.sources import records
from closebook.sources.formats import Format, TextFormat, XmlFormat, ZippedTextFormat
from closebook.sources.landing import Landing
from closebook.sources.records import PLAIN_DECIMAL, SHORT_TEXT, Field, Layout
from closebook.sources.waves import Wave, split_into_batches, separate_small_files

STANDARD = "standard"
NO_OPEN_INT = "no_open_int"
OPEN_INT = "open_int"
# Sentinel layouts for files that aren't read: no route matches the name (skipped), or the path is too long (refused).
SKIPPED, REFUSED = UNREAD = "skipped", "refused"

# File name prefixes for each layout. The vendor uses different layouts for daily and yearly EUREX files,
# and there is no known layout for AMEX archives.
_CASH_MARKETS = (
    "ASX",
    "FOREX",
    "INDEX",
    "LSE",
    "NASDAQ",
    "NYSE",
    "OTCBB",
    "SGX",
    "TSX",
    "TSXV",
    "USMF",
)
_FUTURES_MARKETS = ("CFE", "LIFFE", "MGEX", "NYBOT", "WCE")
DAILY_ROUTES = {
    NO_OPEN_INT: (*_CASH_MARKETS, "AMEX", "EUREX"),
    OPEN_INT: _FUTURES_MARKETS,
}
ARCHIVE_ROUTES = {NO_OPEN_INT: _CASH_MARKETS, OPEN_INT: (*_FUTURES_MARKETS, "EUREX")}


@dataclass(frozen=True)
class Feed:
    """Defines how one type of vendor file is matched, parsed and staged.

    ``pattern`` must match the entire path under ``folder``, case-insensitively. ``routes`` maps each layout
    to its file name prefixes. Paths too long for the file table are reported, and those files are not read
    if ``refuses_long_paths`` is set.
    """

    name: str
    folder: str
    pattern: str
    source_id: int
    stage: Table
    layouts: Mapping[str, Layout]
    routes: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {STANDARD: ("",)}
    )
    format: Format = TextFormat()
    refuses_long_paths: bool = False

    @property
    def is_archived(self) -> bool:
        return isinstance(self.format, ZippedTextFormat)

    def owns(self, path: Column) -> Column:
        """Return a predicate that matches the landing paths belonging to this feed."""
        return path.rlike(rf"^\Q{self.folder}\E/(?is:{self.pattern})\z")

    def layout_of(self, path: Column) -> Column:
        """Return the layout for the longest matching file name prefix, or ``SKIPPED`` if none matches."""
        layout_by_prefix = {
            prefix.upper(): layout
            for layout, prefixes in self.routes.items()
            for prefix in prefixes
        }
        pattern = "|".join(
            map(re.escape, sorted(layout_by_prefix, key=len, reverse=True))
        )
        matched_prefix = F.regexp_extract(
            F.upper(paths.short_name(path)), f"^({pattern})", 1
        )
        layout_map = F.map_from_arrays(
            F.lit(list(layout_by_prefix)), F.lit(list(layout_by_prefix.values()))
        ).cast("map<string,string>")
        return F.coalesce(F.try_element_at(layout_map, matched_prefix), F.lit(SKIPPED))

    def route(self, listing_df: DataFrame) -> DataFrame:
        """Filter a listing to this feed's files and add ``feed`` and ``layout`` columns."""
        path = F.col("path")
        is_refused = F.lit(self.refuses_long_paths) & (F.length(path) > MAX_TEXT_LENGTH)
        layout = F.when(is_refused, REFUSED).otherwise(self.layout_of(path))
        return listing_df.filter(self.owns(path)).withColumns(
            {"feed": F.lit(self.name), "layout": layout}
        )

    def read(self, landing: Landing, routed_df: DataFrame) -> DataFrame:
        """Return valid and rejected records, plus a ``line_no`` 0 row for each file and archive member opened.

        Files are read eagerly, a few batches at a time, into one scratch table. Only rejected records keep ``line``.
        """
        spark = routed_df.sparkSession
        folder = scratch_path(spark, "records")

        def parse_batch(
            batch_no: int, read_lines: Callable[[], DataFrame]
        ) -> StructType:
            with scratch_scope(spark):
                parsed_df = records.parse_lines(read_lines(), self.layouts)
                parsed_df = parsed_df.withColumn(
                    "line", F.expr("if(reason IS NULL OR line_no = 0, NULL, line)")
                )
                parsed_df.write.parquet(f"{folder}/part={batch_no}")
                return parsed_df.schema

        with BackgroundExecutor(spark) as executor:
            batches = enumerate(
                self._parts(landing, routed_df.filter(~F.col("layout").isin(*UNREAD)))
            )
            futures = [executor.start(parse_batch, *batch) for batch in batches]
        schemas = [future.result() for future in futures]
        return read_parquet(spark, schemas[0], [folder]).drop("part")

    def _parts(
        self, landing: Landing, files: DataFrame
    ) -> Iterator[Callable[[], DataFrame]]:
        """Yield one callable per batch of files that reads its lines. At least one is always yielded."""
        is_plain_text = isinstance(self.format, TextFormat) and not self.is_archived
        small_files_df, remaining_df = (
            separate_small_files(files) if is_plain_text else (None, files)
        )
        if small_files_df is not None:
            yield lambda: self.format.fetched_lines(landing.fetch(small_files_df))
        if remaining_df is not None:
            for batch_df in split_into_batches(remaining_df):
                yield lambda batch_df=batch_df: self.format.lines(
                    Wave(landing, batch_df)
                )


def _xml_feed(
    name: str,
    file_name: str,
    source_id: int,
    stage: Table,
    tag: str,
    **attributes: Field,
) -> Feed:
    return Feed(
        name=name,
        folder="lists",
        pattern=rf"(.*/)?\Q{file_name}\E",
        source_id=source_id,
        stage=stage,
        layouts={STANDARD: tuple(attributes.values())},
        format=XmlFormat(tag, tuple(attributes)),
    )


_OHLCV_FIELDS = tuple(
    Field(name, PLAIN_DECIMAL, required=True) for name in (*PRICES, "volume")
)
_OPEN_INTEREST = Field("open_int", PLAIN_DECIMAL)
_EXCHANGE_BAR = (
    Field("symbol", SHORT_TEXT),
    Field("trade_date", records.DAY_FIRST_DATE, required=True),
    *_OHLCV_FIELDS,
)
_EXCHANGE_BAR_LAYOUTS = {
    NO_OPEN_INT: _EXCHANGE_BAR,
    OPEN_INT: (*_EXCHANGE_BAR, _OPEN_INTEREST),
}

DAILY_FILES = Feed(
    name="daily",
    folder="daily files",
    pattern=r".*\.csv",
    source_id=schema.DAILY_SOURCE,
    stage=schema.STAGE_EOD,
    layouts=_EXCHANGE_BAR_LAYOUTS,
    routes=DAILY_ROUTES,
)
ARCHIVES = Feed(
    name="archive",
    folder="archives",
    pattern=r"[^/]*\.zip",
    source_id=schema.ARCHIVE_SOURCE,
    stage=schema.STAGE_EOD,
    layouts=_EXCHANGE_BAR_LAYOUTS,
    routes=ARCHIVE_ROUTES,
    format=ZippedTextFormat(),
)
TICKER_FILES = Feed(
    name="history",
    folder="history",
    pattern=r".*\.txt",
    source_id=schema.SHARE_SOURCE,
    stage=schema.STAGE_TICKER,
    layouts={
        STANDARD: (
            Field("trade_date", records.ISO_DATE, required=True),
            *_OHLCV_FIELDS,
            _OPEN_INTEREST,
        )
    },
)
CRYPTO_FILES = Feed(
    name="crypto",
    folder="crypto",
    pattern=r".*\.csv",
    source_id=schema.COIN_SOURCE,
    stage=schema.STAGE_CRYPTO,
    layouts={
        STANDARD: (
            Field("start_ts", records.DATE_OR_TIME),
            Field("end_ts", records.DATE_OR_TIME),
            *(Field(name, PLAIN_DECIMAL) for name in (*PRICES, "volume", "market_cap")),
        )
    },
)
MANUAL_LISTS = Feed(
    name="manual",
    folder="manual",
    pattern=r".*\.txt",
    source_id=schema.MANUAL_LIST_SOURCE,
    stage=schema.STAGE_MANUAL,
    layouts={
        STANDARD: (
            Field("symbol", SHORT_TEXT, required=True),
            Field("description", SHORT_TEXT, required=True),
        )
    },
    format=TextFormat("\t"),
)
EXCHANGE_LISTS = _xml_feed(
    "exchanges",
    "exchanges.xml",
    schema.EXCHANGE_LIST_SOURCE,
    schema.STAGE_EXCHANGES,
    tag="EXCHANGE",
    Code=Field("code", SHORT_TEXT),
    Name=Field("name", SHORT_TEXT),
    LastTradeDateTime=Field("last_trade", records.ISO_TIME),
    Country=Field("country", SHORT_TEXT),
    Currency=Field("currency", SHORT_TEXT),
    Advances=Field("advances", records.INT),
    Declines=Field("declines", records.SMALLINT),
    Suffix=Field("suffix", SHORT_TEXT),
    Timezone=Field("timezone", SHORT_TEXT),
    IsIntraday=Field("is_intraday", records.TRUE_OR_FALSE),
)
SYMBOL_LISTS = _xml_feed(
    "symbols",
    "symbols.xml",
    schema.SYMBOL_LIST_SOURCE,
    schema.STAGE_SYMBOLS,
    tag="SYMBOL",
    Code=Field("code", SHORT_TEXT),
    Name=Field("name", SHORT_TEXT),
)

# In dependency order: bars depend on listings, and listings depend on exchanges. A ticker first loaded from a
# per-ticker history file would remain assigned to the unknown exchange.
FEEDS = (
    EXCHANGE_LISTS,
    SYMBOL_LISTS,
    MANUAL_LISTS,
    ARCHIVES,
    DAILY_FILES,
    TICKER_FILES,
    CRYPTO_FILES,
)
PRICE_FEEDS = (ARCHIVES, DAILY_FILES, TICKER_FILES, CRYPTO_FILES)
TEXT_FEEDS = (DAILY_FILES, CRYPTO_FILES, TICKER_FILES, MANUAL_LISTS)


def source_id_for_path(path: Column) -> Column:
    """Return a landed file's source id based on its top-level folder, or null if no feed uses that folder."""
    source_id = F.when(EXCHANGE_LISTS.owns(path), EXCHANGE_LISTS.source_id)
    for feed in FEEDS:
        if feed is not EXCHANGE_LISTS:
            source_id = source_id.when(
                path.startswith(f"{feed.folder}/"), feed.source_id
            )
    return source_id.cast("bigint")


def _feed_value_for_path(
    feeds: Sequence[Feed], value: Callable[[Feed], Column | str | None]
) -> Column:
    return F.coalesce(
        *[F.when(feed.owns(F.col("path")), value(feed)) for feed in feeds]
    )


def manifest(landing: Landing, feeds: Sequence[Feed]) -> DataFrame:
    """List the feeds' files with their ``feed``, ``layout`` and, for archives, ``archive_stem``."""
    routing_columns = {
        "feed": _feed_value_for_path(feeds, lambda feed: feed.name),
        "layout": _feed_value_for_path(
            feeds, lambda feed: feed.layout_of(F.col("path"))
        ),
        "archive_stem": _feed_value_for_path(
            feeds, lambda feed: paths.stem("path") if feed.is_archived else None
        ).cast("string"),
    }
    return (
        landing.list_files([feed.folder for feed in feeds])
        .withColumns(routing_columns)
        .filter("feed IS NOT NULL")
    )


def list_files_with_feed(landing: Landing, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """List every landed file with its matching ``feed``, or null for unmatched files that no job would process."""
    feed_name = _feed_value_for_path(feeds, lambda feed: feed.name)
    return landing.list_files().select(
        "path", feed_name.alias("feed"), "size_bytes", "modified_at"
    )
