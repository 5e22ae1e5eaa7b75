"""Generate a small snapshot in which nearly every row is an edge case.

All names, prices and corrupt files are synthetic. Values are sampled from small pools so that ties,
duplicates, nulls and orphaned foreign keys occur together far more often than in real data.
"""

import random
from datetime import datetime, timedelta
from xml.sax.saxutils import quoteattr

from tests.support.rows import (
    NOON,
    bar,
    data_file,
    day,
    exchange,
    landed,
    staged,
    symbol,
    build_zip,
)

TICKERS = [
    "AAA",
    " aaa ",
    "BBB",
    "Bbb",
    "CCC",
    "DDD",
    "EEE",
    "BTC",
    "NA",
    "NULL",
    "A.B",
    "7203",
    "AAA\t",
    "É",
    " ",
]
NEW_TICKERS = ["NEW", " new", "FRESH", "", None]
NAMES = [
    None,
    "",
    " ",
    "Alpha Inc",
    " ALPHA INC",
    "Beta & Söhne",
    'Gamma "電機"',
    "Velmorix Motors Inc",
    "BBB",
]
PRICE_POOL = [None, 0, -1, "0.00000001", "0.00000003", 1, 2, "2.02", 5, 10, 11, 300000]
FILE_NAMES = [
    "\\by hand.",
    "M:\\Feeds\\NASDAQ_20240701.csv",
    "/feeds/nasdaq_2023/nasdaq_1.CSV",
    "/feeds/ NYSE _2.csv",
    "M:\\Feeds\\CFE_3.csv",
    "/feeds/_NYSE.csv",
    "/feeds/XYZ_1.csv",
    "NYSE_plain",
    "/history/Shares/aaa.us.txt",
    "/history/Shares/aaa.b.us.txt",
    "M:\\History\\etfs extra\\fresh.us.txt",
    "/history/Old ETFs/bbb.us.txt",
    "ETFs/ccc.us.txt",
    "/history/ETFs/.us.txt",
    "/lists/NYSE/symbols.xml",
    "M:\\Lists\\nasdaq\\symbols.xml",
    "/lists/elsewhere/symbols.xml",
    "/lists//symbols.xml",
    "NYSE/symbols.xml",
    "/manual/NYSE.txt",
    "/manual/lse.TXT",
    "/manual/NYSE.old.txt",
    "/manual/CFE",
    "/v1.2/" + "deep/" * 60 + "notes.txt",
    "/lists/NYSE/symbols.xml",
]
LOCKED_FILES = (2, 9, 15)
SYMBOL_COUNT = 24


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    tables = {
        **generator.catalog(),
        "bars": generator.bars(),
        **generator.batches(),
        "landing_files": generator.delivery(),
    }
    return tables | {"later_files": generator.later_delivery(tables["landing_files"])}


class _EdgeCaseGenerator(random.Random):
    def lineage(self, *frequent_file_ids):
        # The orphaned file_id is max(file_id) + 1, so naive file registration would collide with it.
        file_ids = [*range(len(FILE_NAMES) + 1), None, *frequent_file_ids * 12]
        return {
            "source_id": self.choice([3, 3, 3, 5, 8, 9, 10, 99, None]),
            "file_id": self.choice(file_ids),
            "changed_by": self.choice(["loader", "desk"]),
            "changed_at": NOON
            + timedelta(
                minutes=30 * self.randrange(90), microseconds=self.choice([0, 0, 1])
            ),
        }

    def catalog(self):
        parents = {
            0: None,
            1: None,
            2: None,
            3: 0,
            4: 0,
            5: 3,
            6: 5,
            7: 6,
            8: 7,
            9: 1,
            10: 9,
            101: 2,
        }
        symbols = [
            symbol(
                symbol_id,
                self.choice(TICKERS),
                self.choice([0, 0, 1, 1, 1, 1, 2, 2, 3, 7, 8, None]),
                name=self.choice(NAMES),
                description=self.choice(NAMES),
                type_id=self.choice([0, 1, 3, 4, 9, None]),
                **self.lineage(),
            )
            for symbol_id in range(SYMBOL_COUNT - 2)
        ]
        duplicate_symbols = [
            symbol(SYMBOL_COUNT - 2, "twin", 0, file_id=1),
            symbol(SYMBOL_COUNT - 1, "TWIN", 1, file_id=2, name=" VELMORIX motors inc"),
        ]
        exchange_specs = {
            0: ("Unknown", 0),
            1: ("NASDAQ", 1),
            2: ("NYSE", None),
            3: ("CFE", 99),
            4: ("LSE", 1),
            5: ("lse", 2),
        }
        return {
            "sources": [
                {"source_id": key, "parent_id": parent_id, "name": f"Feed {key % 5}"}
                for key, parent_id in parents.items()
            ],
            "exchanges": [
                exchange(7, " nasdaq"),
                *(
                    exchange(key, code, file_id=file_id)
                    for key, (code, file_id) in exchange_specs.items()
                ),
            ],
            "data_files": [
                data_file(
                    key,
                    name,
                    source_id=self.choice([3, 10, 10, None]),
                    is_locked=key in LOCKED_FILES,
                )
                for key, name in enumerate(FILE_NAMES)
            ],
            "symbols": symbols + duplicate_symbols,
        }

    def recent_day(self):
        return day(self.choice([-3, 0, 180, 182, 184, 186, 188]))

    def bars(self):
        day_offsets = [*range(-400, -10, 13), -3, *range(0, 185, 2)]
        rows = []
        for symbol_id in [*range(2, SYMBOL_COUNT - 2), SYMBOL_COUNT, None]:
            price = self.choice([1, 40, 300])
            missing_rate = self.choice([0, 0.05, 0.7])
            for offset in day_offsets[
                self.choice([0, 0, 40]) : self.choice([None, None, -6, -5, 60])
            ]:
                price = max(
                    1,
                    self.choice(
                        [price] * 20
                        + [price + 1, price - 1] * 10
                        + [price * 2, price // 3]
                    ),
                )
                for _ in range(
                    0 if self.random() < missing_rate else self.choice([1, 1, 1, 2, 3])
                ):
                    row = bar(
                        None,
                        symbol_id,
                        day(offset),
                        price,
                        volume=self.choice([None, 0, 500, 501, *[100] * 12]),
                    )
                    if self.random() < 0.15:
                        row[
                            self.choice(["open", "high", "low", "close", "open_int"])
                        ] = self.choice(PRICE_POOL)
                    rows.append(row | self.lineage(1, 2))
        for offset in day_offsets:
            rows.append(bar(None, SYMBOL_COUNT - 1, day(offset), 10))
            rows.append(
                bar(
                    None,
                    SYMBOL_COUNT - 2,
                    day(offset),
                    self.choice([9, 11] * 12 + ["11.00000001"]),
                )
            )
        return [
            row | {"bar_id": bar_id}
            for row, bar_id in zip(rows, self.sample(range(10**5), len(rows)))
        ]

    def batches(self):
        def make_batch(size, frequent_file_ids, make_row):
            return [
                make_row() | self.lineage(*frequent_file_ids) | {"row_id": row_id}
                for row_id in self.sample(range(9999), size)
            ]

        def make_quote():
            ticker = self.choice(TICKERS + NEW_TICKERS)
            return staged(
                None,
                ticker,
                self.recent_day(),
                self.choice([1, 1, 2, 40]),
                open_int=self.choice([None, None, 5]),
            )

        def make_crypto_quote():
            start = datetime.combine(
                self.recent_day(), datetime.min.time()
            ) + timedelta(hours=self.choice([0, 1, 23]))
            end = start + timedelta(
                seconds=self.choice([3600, 3600, 3599, 60.5, 0, -60])
            )
            nulls = dict.fromkeys(
                self.sample(["end_ts", "low", "volume"], self.choice([0, 0, 1]))
            )
            return make_quote() | {"start_ts": start, "end_ts": end} | nulls

        def make_exchange():
            code = self.choice(
                ["NASDAQ", "nyse ", "CFE", "LSE", " Sgx", "SGX", "WCE", " ", None]
            )
            return {
                "code": code,
                "name": self.choice(NAMES),
                "country": self.choice([" XA ", None]),
                "declines": 7,
            }

        def make_listing():
            return {
                "code": self.choice(TICKERS + NEW_TICKERS),
                "name": self.choice(NAMES),
            }

        def make_manual_entry():
            return {
                "symbol": self.choice(TICKERS + NEW_TICKERS[:-1]),
                "description": self.choice(NAMES[1:]),
            }

        return {
            "stage_eod": make_batch(500, (1, 2, 3), make_quote),
            "stage_ticker": make_batch(200, (8, 9, 10, 11), make_quote),
            "stage_crypto": make_batch(150, (1,), make_crypto_quote),
            "stage_exchanges": make_batch(30, (), make_exchange),
            "stage_symbols": make_batch(300, (14, 15), make_listing),
            "stage_manual": make_batch(60, (19, 20), make_manual_entry),
        }

    def text(self, make_record, delimiter=","):
        """Generate delimited text with some malformed records, LF or CRLF line endings and an optional BOM."""
        lines = ["Header"]
        for _ in range(self.randrange(8, 30)):
            fields = [str(value or "") for value in make_record()]
            if self.random() < 0.3:
                bad_values = [
                    "",
                    "n/a",
                    "1e3",
                    " 1",
                    "1.2.3",
                    "9" * 31,
                    "31-Feb-2024",
                    "2024-02-30",
                    "2024-7-1",
                    "Q" * 256,
                ]
                fields[self.randrange(len(fields))] = self.choice(
                    [*bad_values, '"x"', delimiter, "1\r2"]
                )
            lines.append("" if self.random() < 0.05 else delimiter.join(fields))
        line_ending = self.choice(["\n", "\r\n"])
        return (
            self.choice(["", "\ufeff"])
            + line_ending.join(lines)
            + self.choice(["", line_ending])
        )

    def xml(self, tag, attributes):
        def make_element():
            sampled_attrs = {
                name: self.choice(pool) for name, pool in attributes.items()
            }
            serialized_attrs = [
                f"{name}={quoteattr(text)}"
                for name, text in sampled_attrs.items()
                if text is not None
            ]
            return f"<{tag} {' '.join(serialized_attrs)}/>"

        return f'\ufeff<?xml version="1.0" encoding="UTF-8"?>\n<{tag}S>{"".join(make_element() for _ in range(25))}</{tag}S>'

    def delivery(self):
        def sample_numbers(count):
            return [self.choice(["1", "2.5", "-3", "0.00000001"]) for _ in range(count)]

        def make_eod_csv(field_count):
            tickers = TICKERS[:4] + NEW_TICKERS
            return self.text(
                lambda: [
                    self.choice(tickers),
                    f"{self.recent_day():%d-%b-%Y}",
                    *sample_numbers(field_count - 2),
                ]
            )

        def make_history_csv():
            return self.text(lambda: [self.recent_day(), *sample_numbers(6)])

        def make_crypto_csv():
            return self.text(
                lambda: [
                    day(0),
                    f"{self.recent_day()}{self.choice(['', ' 13:05:00', ' 24:00:00'])}",
                    *sample_numbers(6),
                ]
            )

        def make_manual_tsv():
            return self.text(
                lambda: [self.choice(TICKERS + NEW_TICKERS), self.choice(NAMES)], "\t"
            )

        def make_symbols_xml():
            return self.xml(
                "SYMBOL",
                {"Code": TICKERS + NEW_TICKERS, "Name": [*NAMES, "é" * 255, "é" * 256]},
            )

        def make_exchanges_xml():
            attributes = {
                "Code": ["NASDAQ", " nyse", "CFE", "LSE", "EUREX", "unknown", "", None],
                "Name": NAMES,
                "LastTradeDateTime": [
                    None,
                    "2024-07-15T16:00:00",
                    "2018-11-04T00:30:00",
                    "2024-07-15",
                ],
                "Advances": ["", "12", "-4", "2147483647", "2147483648"],
                "Declines": ["3", "0", "32767", "32768"],
                "IsIntraday": ["true", "false", None, "true", "yes"],
            }
            return self.xml("EXCHANGE", attributes)

        valid_zip = build_zip(
            {"NYSE_1.csv": make_eod_csv(7), "NYSE_2.csv": make_eod_csv(7)}
        )
        files = {
            "daily files/NASDAQ_1.csv": make_eod_csv(7),
            "daily files/a/b/c/d/nasdaq_2 (1).CSV": make_eod_csv(7),
            "daily files/_held [x] 5%/NYSE_3:30.csv": make_eod_csv(7),
            "daily files/a/CFE_1.csv": make_eod_csv(8),
            "daily files/a/EUREX_1.csv": make_eod_csv(7),
            "daily files/a/TSXV_1.csv": make_eod_csv(7),
            "daily files/a/NYSE-1.csv": make_eod_csv(7),
            "daily files/a/NYSE_wrong_width.csv": make_eod_csv(8),
            "daily files/a/NYSE_empty.csv": "",
            "daily files/a/_NYSE.csv": make_eod_csv(7),
            "daily files/a/NYSE_1.csv.partial": make_eod_csv(7),
            "Daily Files 2/NYSE_1.csv": make_eod_csv(7),
            "archives/NASDAQ_2024.v2.ZIP": build_zip(
                {
                    "z/NASDAQ_2.CSV": make_eod_csv(7),
                    "z/": "",
                    "NASDAQ_1.csv": make_eod_csv(7),
                    "a.txt": "",
                }
            ),
            "archives/NYSE_2024.zip": build_zip(
                {
                    "NASDAQ_3.csv": make_eod_csv(7),
                    "NYSE_1.csv": make_eod_csv(7),
                    "NYSE_2.csv": "",
                }
            ),
            "archives/EUREX_2024.zip": build_zip({"CFE_1.csv": make_eod_csv(8)}),
            "archives/AMEX_2024.zip": valid_zip,
            "archives/done/NYSE_2023.zip": valid_zip,
            "archives/NYSE_cut.zip": valid_zip[:-30],
            "archives/NYSE_bad_last_member.zip": valid_zip[:-150]
            + bytes([valid_zip[-150] ^ 0xFF])
            + valid_zip[-149:],
            "archives/NYSE_empty.zip": b"",
            "history/Shares/aaa.us.txt": make_history_csv(),
            "history/Shares/aaa.b.us.TXT": make_history_csv(),
            "history/etfs 2/more/aaa.us.txt": make_history_csv(),
            "history/Old ETFs/only.us.txt": make_history_csv(),
            "history/.us.txt": make_history_csv(),
            "crypto/coin_1.csv": make_crypto_csv(),
            "crypto/more/coin_2.CSV": make_crypto_csv(),
            "manual/NYSE.txt": make_manual_tsv(),
            "manual/saved/nasdaq.TXT": make_manual_tsv(),
            "manual/NYSE.old.txt": make_manual_tsv(),
            "manual/readme": "notes",
            "lists/1/NYSE/symbols.xml": make_symbols_xml(),
            "lists/2/nyse/Symbols.XML": make_symbols_xml(),
            "lists/NASDAQ/symbols.xml": make_symbols_xml(),
            "lists/symbols.xml": make_symbols_xml(),
            "lists/3/NYSE/symbols.xml": make_symbols_xml()[:-3],
            "lists/4/NYSE/symbols.xml": make_symbols_xml() + "<SYMBOLS/>",
            "lists/exchanges.xml": make_exchanges_xml(),
            "lists/1/EXCHANGES.xml": make_exchanges_xml(),
            "lists/2/exchanges.xml": "",
            "stray.csv": make_eod_csv(7),
        }
        return [
            landed(path, content, minute=self.choice([0, 0, 1, -90_000]))
            for path, content in files.items()
        ]

    def later_delivery(self, first_delivery):
        """Generate a second delivery for incremental loads.

        Existing files are unchanged, touched, rewritten or emptied. New files have earlier or later
        modification times, and some have paths over the length limit.
        """
        files = []
        for original, replacement, extra in zip(
            first_delivery, self.delivery(), self.delivery()
        ):
            folder, _, name = original["path"].rpartition("/")
            rewritten, touched, emptied = (
                landed(original["path"], content, 9)
                for content in (replacement["content"], original["content"], "")
            )
            files.append(
                self.choice(
                    [original, touched, emptied, rewritten, rewritten, rewritten]
                )
            )
            path = (
                f"{folder}/{name[:4]} 2{name[4:]}"
                if folder == "archives"
                else f"{folder}/later/{name}".lstrip("/")
            )
            files.append(landed(path, extra["content"], self.choice([-99_000, 0, 9])))
            if name in ("NASDAQ_1.csv", "coin_1.csv"):
                files.append(
                    landed(f"{folder}/{'deep/' * 50}{name}", replacement["content"], 20)
                )
        return files
