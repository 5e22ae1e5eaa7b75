"""Builders for small test tables and vendor files. Unspecified columns get a default value or null."""

import io
import os
import zipfile
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from closebook.schema import AMOUNT, DATA_TABLES, LANDING_FILES, LATER_FILES, PRICES

NOON = datetime(2024, 7, 2, 12)
_DEFAULTS = {
    "changed_by": "loader",
    "changed_at": NOON,
    "is_altered": False,
    "is_locked": False,
}


def day(offset: int) -> date:
    """Return the date ``offset`` days after Monday, 1 January 2024."""
    return date(2024, 1, 1) + timedelta(offset)


def bar(bar_id, symbol_id, trade_date, close, **overrides):
    ids = {"bar_id": bar_id, "source_id": 3, "symbol_id": symbol_id, "file_id": 1}
    return {
        **ids,
        "trade_date": trade_date,
        **dict.fromkeys(PRICES, close),
        "volume": 100,
        **overrides,
    }


def series(symbol_id, closes, **columns):
    """Build consecutive daily bars starting at ``day(0)``. Each entry in ``columns`` lists one value per bar."""
    return [
        bar(
            symbol_id * 10_000 + index,
            symbol_id,
            day(index),
            close,
            **{name: values[index] for name, values in columns.items()},
        )
        for index, close in enumerate(closes)
    ]


def staged(row_id, ticker, trade_date, close, **overrides):
    return {
        **bar(None, None, trade_date, close),
        "row_id": row_id,
        "symbol": ticker,
        **overrides,
    }


def symbol(symbol_id, ticker, exchange_id=1, **overrides):
    return {
        "symbol_id": symbol_id,
        "symbol": ticker,
        "exchange_id": exchange_id,
        **overrides,
    }


def exchange(exchange_id, code, **overrides):
    return {"exchange_id": exchange_id, "code": code, **overrides}


def data_file(file_id, file_name, **overrides):
    return {"file_id": file_id, "file_name": file_name, **overrides}


def landed(path, content, minute=0):
    data = content.encode() if isinstance(content, str) else content
    return {
        "path": path,
        "modified_at": NOON + timedelta(minutes=minute),
        "content": data,
    }


def build_zip(members, compression=zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def write_snapshot(folder: Path, **tables) -> str:
    folder.mkdir(exist_ok=True)
    for table in (*DATA_TABLES, LANDING_FILES, LATER_FILES):
        amount_columns = [
            field.name for field in table.schema if field.dataType == AMOUNT
        ]
        rows = [
            _DEFAULTS
            | row
            | {
                name: Decimal(str(row[name]))
                for name in amount_columns
                if row.get(name) is not None
            }
            for row in tables.get(table.name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(table.schema)),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table}.parquet").to_pylist()


def write_landing_files(folder: Path, *files) -> None:
    """Write file records built by ``landed`` to disk and set their modification times."""
    for file in files:
        target = folder / file["path"]
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(file["content"])
        mtime = file["modified_at"].replace(tzinfo=UTC).timestamp()
        os.utime(target, (mtime, mtime))
