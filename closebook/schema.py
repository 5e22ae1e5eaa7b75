"""Warehouse table definitions and the reserved ids shared by all loads."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()
AMOUNT = DecimalType(38, 8)

MAX_TEXT_LENGTH, MAX_FOLDER_LENGTH = 255, 260

PRICES = ("open", "high", "low", "close")
MEASURES = (*PRICES, "volume", "open_int")
AUDIT_COLUMNS = ("changed_by", "changed_at")
LINEAGE_COLUMNS = ("source_id", "file_id", *AUDIT_COLUMNS)
BAR_KEY = ("source_id", "symbol_id", "trade_date")

# Source ids that the loads assign to the rows they write.
HAND_ENTRY_SOURCE = 2
DAILY_SOURCE = 3
EXCHANGE_LIST_SOURCE = 4
ARCHIVE_SOURCE = 5
MANUAL_LIST_SOURCE = 6
SYMBOL_LIST_SOURCE = 7
COIN_SOURCE = 8
FUND_SOURCE = 9
SHARE_SOURCE = 10

# Sentinel ids for "no file", "unknown exchange" and "unknown type".
PLACEHOLDER_FILE = 0
UNKNOWN_EXCHANGE = 0
UNKNOWN_TYPE = 4


@dataclass(frozen=True)
class IdRanges:
    """Partitioning of an id column into fixed ranges of ``2 ** bits`` values.

    A row's range depends only on its id, so the assignment is stable.
    """

    column: str
    bits: int

    @property
    def number(self) -> str:
        """The SQL expression for a row's range number. Null ids map to range 0."""
        return f"shiftright(coalesce({self.column}, 0L), {self.bits})"

    def of(self, df: DataFrame) -> set[int]:
        """Return the distinct range numbers of the rows in ``df``."""
        return {number for (number,) in df.selectExpr(self.number).distinct().collect()}


@dataclass(frozen=True)
class Table:
    """A table's name, schema and file layout.

    If ``order_in_year`` is set, files are partitioned by the year of ``trade_date`` and sorted by those columns. If
    ``ranges`` is set, they are partitioned by id range. String columns are limited to ``MAX_TEXT_LENGTH``
    characters, except those listed in ``long_texts`` and ``folders``.
    """

    name: str
    schema: StructType
    order_in_year: tuple[str, ...] = ()
    ranges: IdRanges | None = None
    long_texts: tuple[str, ...] = ()
    folders: tuple[str, ...] = ()

    @property
    def refused(self) -> "Table":
        """This table's reject table, which stores each rejected row in full with the rejection reason."""
        return Table(
            f"refused_{self.name}",
            StructType([*self.schema.toNullable(), StructField("reason", TEXT)]),
        )

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def id_column(self) -> str:
        return self.columns[0]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.schema if not field.nullable]


def _build_schema(required: tuple[str, ...], **types: DataType) -> StructType:
    return StructType(
        [
            StructField(name, data_type, name not in required)
            for name, data_type in types.items()
        ]
    )


def _build_audited_schema(required: tuple[str, ...], **types: DataType) -> StructType:
    return _build_schema(
        (*required, *AUDIT_COLUMNS), **types, changed_by=TEXT, changed_at=TIME
    )


def _build_staging_schema(
    required: tuple[str, ...] = (), **payload: DataType
) -> StructType:
    lineage_types = {
        "row_id": ID,
        "source_id": ID,
        "file_id": ID,
        "changed_by": TEXT,
        "changed_at": TIME,
    }
    return _build_schema(
        ("row_id", *AUDIT_COLUMNS, *required), **lineage_types, **payload
    )


_MEASURE_TYPES = dict.fromkeys(MEASURES, AMOUNT)
_REQUIRED_BAR_COLUMNS = ("trade_date", *PRICES, "volume")

SOURCES = Table(
    "sources",
    _build_audited_schema(
        required=("source_id", "name"),
        source_id=ID,
        parent_id=ID,
        name=TEXT,
        description=TEXT,
        stage_table=TEXT,
        data_dir=TEXT,
        error_dir=TEXT,
        archive_dir=TEXT,
        url=TEXT,
    ),
    long_texts=("description", "url"),
    folders=("data_dir", "error_dir", "archive_dir"),
)
DATA_FILES = Table(
    "data_files",
    _build_audited_schema(
        required=("file_id", "file_name", "is_altered", "is_locked"),
        file_id=ID,
        source_id=ID,
        file_name=TEXT,
        is_altered=FLAG,
        is_locked=FLAG,
    ),
    ranges=IdRanges("file_id", 21),
)
SYMBOL_TYPES = Table(
    "symbol_types",
    _build_audited_schema(
        required=("type_id", "name"), type_id=ID, name=TEXT, description=TEXT
    ),
    long_texts=("description",),
)
EXCHANGES = Table(
    "exchanges",
    _build_audited_schema(
        required=("exchange_id", "code"),
        exchange_id=ID,
        source_id=ID,
        file_id=ID,
        code=TEXT,
        description=TEXT,
        country=TEXT,
        currency=TEXT,
        suffix=TEXT,
        timezone=TEXT,
        is_intraday=FLAG,
        last_trade=TIME,
        advances=IntegerType(),
        declines=IntegerType(),
        wiki_url=TEXT,
    ),
    long_texts=("description", "wiki_url"),
)
SYMBOLS = Table(
    "symbols",
    _build_audited_schema(
        required=("symbol_id", "symbol"),
        symbol_id=ID,
        source_id=ID,
        type_id=ID,
        exchange_id=ID,
        file_id=ID,
        symbol=TEXT,
        name=TEXT,
        description=TEXT,
    ),
    ranges=IdRanges("symbol_id", 20),
    long_texts=("description",),
)
BARS = Table(
    "bars",
    _build_audited_schema(
        required=("bar_id", "trade_date", "is_altered", "is_locked"),
        bar_id=ID,
        source_id=ID,
        symbol_id=ID,
        file_id=ID,
        trade_date=DATE,
        **_MEASURE_TYPES,
        is_altered=FLAG,
        is_locked=FLAG,
    ),
    # The trailing bar_id lets a skewed (symbol_id, file_id, trade_date) key span multiple files.
    order_in_year=("symbol_id", "file_id", "trade_date", "bar_id"),
    # This range size keeps each yearly partition to a few million bars, regardless of table size.
    ranges=IdRanges("symbol_id", 12),
)

STAGE_EOD = Table(
    "stage_eod",
    _build_staging_schema(
        required=_REQUIRED_BAR_COLUMNS, symbol=TEXT, trade_date=DATE, **_MEASURE_TYPES
    ),
)
STAGE_TICKER = Table(
    "stage_ticker",
    _build_staging_schema(
        required=_REQUIRED_BAR_COLUMNS, trade_date=DATE, **_MEASURE_TYPES
    ),
)
STAGE_CRYPTO = Table(
    "stage_crypto",
    _build_staging_schema(
        start_ts=TIME,
        end_ts=TIME,
        **dict.fromkeys((*PRICES, "volume", "market_cap"), AMOUNT),
    ),
)
STAGE_EXCHANGES = Table(
    "stage_exchanges",
    _build_staging_schema(
        code=TEXT,
        name=TEXT,
        last_trade=TIME,
        country=TEXT,
        currency=TEXT,
        advances=IntegerType(),
        declines=ShortType(),
        suffix=TEXT,
        timezone=TEXT,
        is_intraday=FLAG,
    ),
)
STAGE_SYMBOLS = Table("stage_symbols", _build_staging_schema(code=TEXT, name=TEXT))
STAGE_MANUAL = Table(
    "stage_manual",
    _build_staging_schema(
        required=("symbol", "description"), symbol=TEXT, description=TEXT
    ),
)

# One row per landed file processed by a feed, plus one row per archive member read.
DELIVERIES = Table(
    "deliveries",
    _build_audited_schema(
        required=("feed", "path", "modified_at", "size_bytes", "layout", "status"),
        feed=TEXT,
        path=TEXT,
        modified_at=TIME,
        size_bytes=LongType(),
        layout=TEXT,
        member_no=IntegerType(),
        member=TEXT,
        file_id=ID,
        status=TEXT,
    ),
)
# For each crypto file, the end timestamp of the period used for each daily bar.
PERIOD_ENDS = Table(
    "period_ends",
    _build_schema(
        required=("file_id", "trade_date", "end_ts"),
        file_id=ID,
        trade_date=DATE,
        end_ts=TIME,
    ),
    order_in_year=("trade_date", "file_id"),
)
# Invalid records, and unreadable files (which have no line).
QUARANTINE = Table(
    "quarantine",
    _build_audited_schema(
        required=("feed", "path", "reason"),
        feed=TEXT,
        path=TEXT,
        member=TEXT,
        line_no=LongType(),
        reason=TEXT,
        line=TEXT,
    ),
)
# Staged rows that could not be loaded.
UNLOADED_ROWS = Table(
    "unloaded_rows",
    _build_schema(
        required=("load", "row_id", "reason"),
        load=TEXT,
        row_id=ID,
        source_id=ID,
        file_id=ID,
        reason=TEXT,
    ),
)


def _extend_table(name: str, table: Table, **types: DataType) -> Table:
    return Table(
        name, StructType([*_build_schema(tuple(types), **types), *table.schema])
    )


# Per-commit change logs for bars and symbols: before images have sign -1 and after images have sign 1.
# Steps are numbered sequentially within a commit.
_CHANGE_LOG_TYPES = {
    "version": LongType(),
    "step": IntegerType(),
    "job": TEXT,
    "action": TEXT,
    "sign": IntegerType(),
}
BAR_CHANGES = _extend_table("bar_changes", BARS, **_CHANGE_LOG_TYPES)
SYMBOL_CHANGES = _extend_table("symbol_changes", SYMBOLS, **_CHANGE_LOG_TYPES)
CHANGE_LOGS = {BARS.name: BAR_CHANGES, SYMBOLS.name: SYMBOL_CHANGES}
# Before images of bars that were deleted or updated by a withdrawal or a file rollback.
WITHDRAWN_BARS = _extend_table("withdrawn_bars", BARS, version=LongType(), outcome=TEXT)
BACKED_OUT_BARS = _extend_table(
    "backed_out_bars", BARS, version=LongType(), outcome=TEXT
)
RECALLED_FILES = Table(
    "recalled_files", _build_audited_schema(required=("file_id",), file_id=ID)
)
HAND_CORRECTIONS = Table(
    "hand_corrections",
    _build_audited_schema(
        required=("bar_id", "file_id"),
        bar_id=ID,
        file_id=ID,
        old_file_id=ID,
        **{
            f"{prefix}_{name}": AMOUNT for prefix in ("old", "new") for name in MEASURES
        },
    ),
)
# The published company summary, and the yearly totals it is aggregated from.
_TOTALS_TYPES = dict(
    bar_count=LongType(),
    first_date=DATE,
    last_date=DATE,
    low=AMOUNT,
    high=AMOUNT,
    volume=AMOUNT,
)
COMPANY_TOTALS = Table(
    "company_totals", _build_schema(("company",), company=TEXT, **_TOTALS_TYPES)
)
YEARLY_TOTALS = Table(
    "yearly_totals",
    _build_schema(
        ("symbol_id", "year"),
        symbol_id=ID,
        year=IntegerType(),
        **_TOTALS_TYPES,
        volumes=LongType(),
    ),
    ranges=IdRanges("symbol_id", 18),
)
# The published daily, weekly and monthly price series. They use the same partitioning as the bars they derive from.
CONSOLIDATED_BARS = Table(
    "consolidated_bars",
    _build_schema(
        required=("symbol_id", "trade_date", "bar_id"),
        symbol_id=ID,
        trade_date=DATE,
        bar_id=ID,
        source_id=ID,
        file_id=ID,
        **_MEASURE_TYPES,
        bar_count=LongType(),
        source_count=LongType(),
    ),
    order_in_year=("trade_date", "symbol_id"),
    ranges=BARS.ranges,
)
PERIOD_BARS = Table(
    "period_bars",
    _build_schema(
        required=("symbol_id", "grain", "trade_date"),
        symbol_id=ID,
        grain=TEXT,
        trade_date=DATE,
        **dict.fromkeys((*PRICES, "volume"), AMOUNT),
        trading_days=LongType(),
    ),
    order_in_year=("grain", "trade_date", "symbol_id"),
    ranges=BARS.ranges,
)
# The contents of a landing folder stored as a table, one row per file.
LANDING_FILES = Table(
    "landing_files",
    _build_schema(
        required=("path", "modified_at", "content"),
        path=TEXT,
        modified_at=TIME,
        content=BinaryType(),
    ),
)
# Files that arrive in the same folder in a later delivery.
LATER_FILES = Table("later_files", LANDING_FILES.schema)

STORED_TABLES = (SOURCES, DATA_FILES, SYMBOL_TYPES, EXCHANGES, SYMBOLS, BARS)
STAGING_TABLES = (
    STAGE_EOD,
    STAGE_TICKER,
    STAGE_CRYPTO,
    STAGE_EXCHANGES,
    STAGE_SYMBOLS,
    STAGE_MANUAL,
)
DATA_TABLES = (*STORED_TABLES, *STAGING_TABLES)
_LOG_TABLES = (
    DELIVERIES,
    PERIOD_ENDS,
    QUARANTINE,
    UNLOADED_ROWS,
    *(stage.refused for stage in STAGING_TABLES),
)
_HISTORY_TABLES = (
    BAR_CHANGES,
    SYMBOL_CHANGES,
    WITHDRAWN_BARS,
    BACKED_OUT_BARS,
    RECALLED_FILES,
    HAND_CORRECTIONS,
)
_PUBLISHED_TABLES = (COMPANY_TOTALS, YEARLY_TOTALS, CONSOLIDATED_BARS, PERIOD_BARS)
DECLARED_TABLES = {
    table.name: table
    for table in (*DATA_TABLES, *_LOG_TABLES, *_HISTORY_TABLES, *_PUBLISHED_TABLES)
}
