"""Row-by-row reference implementations of the readers and loads in pure Python."""

import io
import math
import re
import zipfile
import zlib
from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from xml.etree import ElementTree

from tests.support.rows import read_rows

OHLCV_COLUMNS = ("open", "high", "low", "close", "volume")
AUDIT_COLUMNS = ("changed_by", "changed_at")
LINEAGE_COLUMNS = ("source_id", "file_id", "path", *AUDIT_COLUMNS)
SEVEN_FIELD_EXCHANGES = (
    "ASX",
    "FOREX",
    "INDEX",
    "LSE",
    "NASDAQ",
    "NYSE",
    "OTCBB",
    "SGX",
    "TSX",
    "USMF",
)
EIGHT_FIELD_EXCHANGES = ("CFE", "LIFFE", "MGEX", "NYBOT", "WCE")


def normalize_text(text):
    return (text or "").strip(" ").upper()


def _strict_parser(pattern, convert):
    def parse(text):
        if not re.fullmatch(pattern, text, re.DOTALL):
            raise ValueError(text)
        return convert(text)

    return parse


def _integer_parser(bits):
    def convert(text):
        if not -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1):
            raise ValueError(text)
        return int(text)

    return _strict_parser(r"-?\d+", convert)


TEXT = _strict_parser(".{1,255}", str)
NUMBER = _strict_parser(r"-?\d{1,30}(\.\d{1,8})?", Decimal)
TIMESTAMP = _strict_parser(r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", datetime.fromisoformat)
DAY_FIRST_DATE = _strict_parser(
    r"\d\d-\w{3}-\d{4}", lambda text: datetime.strptime(text, "%d-%b-%Y").date()
)
ISO_DATE = _strict_parser(
    r"\d{4}-\d\d-\d\d", lambda text: datetime.fromisoformat(text).date()
)
EOD_FIELDS = {
    "symbol": TEXT,
    "trade_date": DAY_FIRST_DATE,
    **dict.fromkeys(OHLCV_COLUMNS, NUMBER),
}
EXCHANGE_ATTRIBUTES = {
    **{
        name: (name.lower(), TEXT)
        for name in ("Code", "Name", "Country", "Currency", "Suffix", "Timezone")
    },
    "LastTradeDateTime": (
        "last_trade",
        _strict_parser(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", datetime.fromisoformat),
    ),
    "Advances": ("advances", _integer_parser(32)),
    "Declines": ("declines", _integer_parser(16)),
    "IsIntraday": (
        "is_intraday",
        _strict_parser("true|false", lambda text: text == "true"),
    ),
}


def _parse_record(raw_values, fields, required=()):
    """Return the parsed record in a single-element list, or an empty list if it is invalid."""
    try:
        record = {
            name: parse(text) if text else None
            for (name, parse), text in zip(fields.items(), raw_values, strict=True)
        }
    except ValueError:
        return []
    return [] if any(record[name] is None for name in required) else [record]


def _parse_text_records(content, fields, required=(), delimiter=","):
    lines = re.split(r"\r?\n|\r\Z", content.decode())[1:]
    return [
        record
        for line in lines
        if line
        for record in _parse_record(line.split(delimiter), fields, required)
    ]


def _parse_eod_records(name, content, seven_field_codes, eight_field_codes):
    fields = (
        EOD_FIELDS
        if name.upper().startswith(seven_field_codes)
        else EOD_FIELDS | {"open_int": NUMBER}
    )
    return (
        _parse_text_records(content, fields, ("trade_date", *OHLCV_COLUMNS))
        if name.upper().startswith(seven_field_codes + eight_field_codes)
        else []
    )


def _parse_daily(name, content):
    return _parse_eod_records(
        name, content, (*SEVEN_FIELD_EXCHANGES, "AMEX", "EUREX"), EIGHT_FIELD_EXCHANGES
    )


def _parse_archive(name, content):
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = {member: archive.read(member) for member in archive.namelist()}
    except (zipfile.BadZipFile, zlib.error, EOFError):
        return []
    return [
        record | {"file_name": f"{name[:-4]}/{member}"}
        for member in sorted(members)
        if member.lower().endswith(".csv")
        for record in _parse_eod_records(
            name,
            members[member],
            SEVEN_FIELD_EXCHANGES,
            (*EIGHT_FIELD_EXCHANGES, "EUREX"),
        )
    ]


def _parse_history(name, content):
    fields = {
        "trade_date": ISO_DATE,
        **dict.fromkeys((*OHLCV_COLUMNS, "open_int"), NUMBER),
    }
    return _parse_text_records(content, fields, ("trade_date", *OHLCV_COLUMNS))


def _parse_crypto(name, content):
    return _parse_text_records(
        content,
        {
            "start_ts": TIMESTAMP,
            "end_ts": TIMESTAMP,
            **dict.fromkeys((*OHLCV_COLUMNS, "market_cap"), NUMBER),
        },
    )


def _parse_manual(name, content):
    return _parse_text_records(
        content, {"symbol": TEXT, "description": TEXT}, ("symbol", "description"), "\t"
    )


def _parse_xml(name, content):
    try:
        root = ElementTree.fromstring(content)
    except ElementTree.ParseError:
        return []
    elements = root.iter(name[: -len("s.xml")].upper())
    fields = dict(EXCHANGE_ATTRIBUTES.values())
    return [
        record
        for element in elements
        for record in _parse_record(map(element.get, EXCHANGE_ATTRIBUTES), fields)
    ]


# Feed name -> (path pattern, source ID, parser, suffix of the ReferenceWarehouse._load_* method).
FEEDS = {
    "exchanges": (r"lists/(?i:(.*/)?exchanges\.xml)", 4, _parse_xml, "exchanges"),
    "symbols": (r"lists/(?i:(.*/)?symbols\.xml)", 7, _parse_xml, "symbols"),
    "manual": (r"manual/(?i:.*\.txt)", 6, _parse_manual, "manual"),
    "archive": (r"archives/(?i:[^/]*\.zip)", 5, _parse_archive, "eod"),
    "daily": (r"daily files/(?i:.*\.csv)", 3, _parse_daily, "eod"),
    "history": (r"history/(?i:.*\.txt)", 10, _parse_history, "ticker"),
    "crypto": (r"crypto/(?i:.*\.csv)", 8, _parse_crypto, "crypto"),
}


def new_files(folder):
    """Return files in the later delivery whose (path, modified_at) is not in the first delivery."""
    seen = {
        (file["path"], file["modified_at"])
        for file in read_rows(folder, "landing_files")
    }
    return [
        file
        for file in read_rows(folder, "later_files")
        if (file["path"], file["modified_at"]) not in seen
    ]


def read_feed(folder, feed, files=None):
    """Return a feed's valid records in arrival order. ``files`` defaults to the first delivery."""
    pattern, source_id, parse, _ = FEEDS[feed]
    rows = []
    files = read_rows(folder, "landing_files") if files is None else files
    for file in sorted(files, key=lambda file: (file["modified_at"], file["path"])):
        if re.fullmatch(pattern, path := file["path"]):
            *_, parent, name = path.split("/")
            lineage = {
                "path": path,
                "folder": parent,
                "file_name": f"/{path}",
                "file_id": path,
                "source_id": source_id,
            }
            rows += [
                lineage | _select_columns(file, ["modified_at"]) | record
                for record in parse(name, file["content"])
            ]
    return rows


def _select_columns(row, columns):
    return {column: row.get(column) for column in columns}


def _parts(row):
    return re.split(r"[\\/]", row["file_name"])


class ReferenceWarehouse:
    """In-memory warehouse backed by lists of dicts.

    Inserted rows have no ``old_*`` ID, and new surrogate keys are ``object()`` placeholders.
    """

    def __init__(self, folder, empty=False):
        self.folder = folder
        self.files = (
            {}
            if empty
            else {file["file_id"]: file for file in read_rows(folder, "data_files")}
        )
        self.exchanges, self.symbols, self.bars = (
            (
                []
                if empty
                else [
                    row | {f"old_{key}": row[key], "action": "kept"}
                    for row in read_rows(folder, table)
                ]
            )
            for table, key in (
                ("exchanges", "exchange_id"),
                ("symbols", "symbol_id"),
                ("bars", "bar_id"),
            )
        )
        if empty:
            self.exchanges.append({"exchange_id": 0, "code": "Unknown"})

    def ingest(self, *feeds, files=None):
        for feed in feeds:
            rows = read_feed(self.folder, feed, files)
            self.files |= {row["file_id"]: {"is_locked": False} for row in rows}
            getattr(self, f"_load_{FEEDS[feed][3]}")(rows)
        return self

    def load(self, *stages):
        for stage in stages:
            rows = sorted(
                read_rows(self.folder, f"stage_{stage}"), key=lambda row: row["row_id"]
            )
            if stage != "crypto":
                rows = [
                    row | _select_columns(self.files[row["file_id"]], ["file_name"])
                    for row in rows
                    if row["file_id"] in self.files
                ]
            getattr(self, f"_load_{stage}")(rows)
        return self

    def listed_bars(self):
        codes = {row["exchange_id"]: row["code"] for row in self.exchanges}
        listings = {
            row["symbol_id"]: _select_columns(row, ["symbol", "name", "exchange_id"])
            for row in self.symbols
        }
        bars = [bar | listings.get(bar["symbol_id"], {}) for bar in self.bars]
        return [
            bar | {"exchange_code": codes.get(bar.get("exchange_id"))} for bar in bars
        ]

    def deduplicate(self):
        sorted_bars = sorted(
            self.bars,
            key=lambda bar: (bool(self.lock_of(bar)), bar.get("bar_id", math.inf)),
        )
        bars_by_key = {
            (bar["source_id"], bar["symbol_id"], bar["trade_date"]): bar
            for bar in sorted_bars
        }
        self.bars = [
            bar for bar in bars_by_key.values() if bar["symbol_id"] is not None
        ]
        self.bars += [bar for bar in sorted_bars if bar["symbol_id"] is None]
        return self

    def merge_unknown_symbols(self):
        def get_priority(bar):
            return (
                bar["source_id"] is not None,
                -(bar["source_id"] or 0),
                bar.get("bar_id", math.inf),
            )

        closes = defaultdict(dict)
        ids_by_ticker = defaultdict(list)
        target_ids = {}
        for bar in sorted(
            (bar for bar in self.bars if (bar["close"] or 0) > 0), key=get_priority
        ):
            closes[bar["symbol_id"]][bar["trade_date"]] = bar["close"]
        for row in sorted(
            self.symbols, key=lambda row: row.get("old_symbol_id", math.inf)
        ):
            if row["exchange_id"] not in (0, None):
                ids_by_ticker[normalize_text(row["symbol"])].append(row["symbol_id"])
        for row in (row for row in self.symbols if row["exchange_id"] == 0):
            unknown_closes, best_match_count = closes[row["symbol_id"]], 19
            for candidate_id in ids_by_ticker[normalize_text(row["symbol"])]:
                matches = [
                    10 * abs(unknown_closes[day] - close) <= close
                    for day, close in closes[candidate_id].items()
                    if day in unknown_closes
                ]
                if sum(matches) > best_match_count and 10 * sum(matches) >= 9 * len(
                    matches
                ):
                    target_ids[row["symbol_id"]], best_match_count = candidate_id, sum(
                        matches
                    )
        for bar in self.bars:
            bar["symbol_id"] = target_ids.get(bar["symbol_id"], bar["symbol_id"])
        return self

    def lock_of(self, row):
        """Return whether the row's file is locked, or None if the file isn't registered."""
        return self.files.get(row.get("file_id"), {}).get("is_locked")

    def _exchange(self, code):
        return min(
            (
                row["exchange_id"]
                for row in self.exchanges
                if normalize_text(row["code"]) == normalize_text(code)
            ),
            default=None,
        )

    def _add_symbol(self, ticker, exchange_id, row, name=None):
        listing = {
            "symbol_id": object(),
            "symbol": ticker,
            "exchange_id": exchange_id,
            "type_id": 4,
            "name": name,
        }
        self.symbols.append(
            listing | _select_columns(row, LINEAGE_COLUMNS) | {"action": "inserted"}
        )
        return self.symbols[-1]

    def _load_exchanges(self, rows):
        for code, row in {
            normalize_text(row["code"]): row
            for row in rows
            if normalize_text(row["code"])
        }.items():
            incoming = _select_columns(
                row, ["country", "currency", "suffix", "timezone"]
            ) | {"description": row["name"]}
            incoming = {
                column: text and text.strip(" ") for column, text in incoming.items()
            }
            incoming |= _select_columns(
                row,
                ["is_intraday", "last_trade", "advances", "declines", *LINEAGE_COLUMNS],
            )
            matches = [
                existing
                for existing in self.exchanges
                if normalize_text(existing["code"]) == code
            ]
            if not matches:
                self.exchanges.append(
                    incoming
                    | {
                        "exchange_id": object(),
                        "code": row["code"].strip(" "),
                        "action": "inserted",
                    }
                )
            elif not any(map(self.lock_of, matches)):
                for existing in matches:
                    existing.update(incoming, action="updated")

    def _load_symbols(self, rows):
        valid_rows = [
            row for row in rows if normalize_text(row["code"]) and len(_parts(row)) > 2
        ]
        for key, row in {
            (normalize_text(row["code"]), self._exchange(_parts(row)[-2])): row
            for row in valid_rows
        }.items():
            matches = [
                existing
                for existing in self.symbols
                if (normalize_text(existing["symbol"]), existing["exchange_id"]) == key
            ]
            if not matches:
                self._add_symbol(*key, row, row["name"])
            for existing in matches:
                if row["name"] not in (None, existing["name"]):
                    existing.update(
                        _select_columns(
                            row, ["name", "source_id", "file_id", "path", "changed_at"]
                        ),
                        action="updated",
                    )

    def _load_manual(self, rows):
        resolved_rows = [
            row | {"exchange_id": self._exchange(_parts(row)[-1].rsplit(".", 1)[0])}
            for row in rows
        ]
        valid_rows = [
            row
            for row in resolved_rows
            if normalize_text(row["symbol"]) and row["exchange_id"] is not None
        ]
        for ticker, row in {
            normalize_text(row["symbol"]): row for row in valid_rows
        }.items():
            description = row["description"].strip(" ")
            matches = [
                existing
                for existing in self.symbols
                if normalize_text(existing["symbol"]) == ticker
            ]
            if not matches:
                self._add_symbol(ticker, row["exchange_id"], row, description)
            for existing in matches:
                if existing.get("description") not in (
                    None,
                    description,
                ) and not self.lock_of(existing):
                    existing.update(
                        _select_columns(row, ["exchange_id", *LINEAGE_COLUMNS]),
                        description=description,
                        action="updated",
                    )

    def _load_eod(self, rows):
        prefixed_rows = [row for row in rows if _parts(row)[-1].find("_") > 0]
        entries = [
            (
                normalize_text(row["symbol"]),
                self._exchange(_parts(row)[-1].split("_")[0]),
                row,
            )
            for row in prefixed_rows
        ]
        self._merge(
            [entry for entry in entries if entry[1] is not None],
            (*OHLCV_COLUMNS, "open_int"),
            by_exchange=True,
        )

    def _load_ticker(self, rows):
        for row in rows:
            if any(folder.lower().startswith("etfs") for folder in _parts(row)[1:-1]):
                row["source_id"] = 9
        self._merge(
            [(normalize_text(_parts(row)[-1].split(".")[0]), 0, row) for row in rows],
            (*OHLCV_COLUMNS, "open_int"),
        )

    def _load_crypto(self, rows):
        sorted_rows = sorted(
            (row for row in rows if row["end_ts"]), key=lambda row: row["end_ts"]
        )
        self._merge(
            [
                ("BTC", 0, row | {"trade_date": row["end_ts"].date()})
                for row in sorted_rows
            ],
            OHLCV_COLUMNS,
        )

    def _merge(self, entries, measures, by_exchange=False):
        listings = defaultdict(list)
        existing_bars = defaultdict(list)
        for listing in self.symbols:
            listings[
                normalize_text(listing["symbol"]),
                listing["exchange_id"] if by_exchange else 0,
            ].append(listing)
        for bar in self.bars:
            existing_bars[bar["source_id"], bar["symbol_id"], bar["trade_date"]].append(
                bar
            )
        latest_rows = {
            (ticker, exchange_id, row["source_id"], row["trade_date"]): row
            for ticker, exchange_id, row in entries
            if ticker
        }
        for (ticker, exchange_id, source_id, trade_date), row in latest_rows.items():
            if not listings[ticker, exchange_id]:
                listings[ticker, exchange_id].append(
                    self._add_symbol(
                        ticker, exchange_id, row, "BitCoin" if "end_ts" in row else None
                    )
                )
            incoming = _select_columns(
                row, [*measures, *LINEAGE_COLUMNS, "trade_date", "modified_at"]
            ) | {"period_end": row.get("end_ts")}
            incoming["turn"] = incoming["modified_at"] and (
                incoming["period_end"],
                incoming["modified_at"],
                incoming["path"],
            )
            for listing in listings[ticker, exchange_id]:
                matches = existing_bars[source_id, listing["symbol_id"], trade_date]
                if not matches:
                    self.bars.append(
                        incoming
                        | {"symbol_id": listing["symbol_id"], "action": "inserted"}
                    )
                for bar in matches:
                    has_changes = any(
                        bar[column] != incoming[column]
                        for column in (*measures, "file_id")
                    )
                    is_stale = (
                        bar.get("turn")
                        and incoming["turn"]
                        and incoming["turn"] < bar["turn"]
                    )
                    if (
                        self.lock_of(bar) is False
                        and (has_changes or incoming["turn"] or not by_exchange)
                        and not is_stale
                    ):
                        bar.update(incoming, action="updated")
