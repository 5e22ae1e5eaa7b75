import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from closebook.functions import decimals, paths
from closebook.functions.dates import Lookback
from closebook.functions.text import is_blank, normalize_text


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


@pytest.mark.parametrize(
    ("path", "parts"),
    [
        (
            "D:\\K\\ETFs\\spy.us.txt",
            ("D:/K/ETFs", "spy.us.txt", "spy.us", "spy", None, "ETFs", True, True),
        ),
        (
            "/x/NYSE/NYSE_1_b.csv",
            (
                "/x/NYSE",
                "NYSE_1_b.csv",
                "NYSE_1_b",
                "NYSE_1_b",
                "NYSE",
                "NYSE",
                True,
                False,
            ),
        ),
        ("\\By hand.", ("", "By hand.", "By hand", "By hand", None, None, True, False)),
        (
            "_plain.csv",
            ("", "_plain.csv", "_plain", "_plain", None, None, False, False),
        ),
        (
            "ETFs/readme",
            ("ETFs", "readme", "readme", "readme", None, None, False, False),
        ),
        (
            "a\n/b/etfs.txt\n",
            ("a\n/b", "etfs.txt\n", "etfs", "etfs", None, "b", True, False),
        ),
    ],
)
def test_path_parts(spark, path, parts):
    extractors = (
        paths.directory,
        paths.short_name,
        paths.stem,
        paths.first_token,
        paths.name_prefix,
        paths.parent_folder,
    )
    predicates = (paths.is_valid_path, paths.in_fund_folder)
    assert (
        evaluate(spark, *[func(F.lit(path)) for func in (*extractors, *predicates)])
        == parts
    )


def test_only_spaces_are_trimmed(spark):
    columns = (
        normalize_text(F.lit(" é\t ")),
        is_blank(F.lit("\t")),
        is_blank(F.lit(None)),
    )
    assert evaluate(spark, *columns) == ("É\t", False, True)


def test_lookback_dates_from_month_end(spark):
    expected_dates = {
        ("YY", 1): date(2023, 8, 31),
        ("q", 1): date(2024, 5, 31),
        ("M", 6): date(2024, 2, 29),
        ("month", -6): date(2024, 2, 29),
        ("wk", 2): date(2024, 8, 17),
        ("y", 3): date(2024, 8, 28),
        ("w", 4): date(2024, 8, 27),
        ("d", 0): date(2024, 8, 31),
        ("hh", 24): date(2024, 8, 30),
        ("hh", 25): date(2024, 8, 29),
        ("ms", 1): date(2024, 8, 30),
    }
    columns = [
        Lookback(*lookback).before(F.lit(date(2024, 8, 31)))
        for lookback in expected_dates
    ]
    assert evaluate(spark, *columns) == tuple(expected_dates.values())


def test_lookback_rejects_unknown_unit():
    with pytest.raises(ValueError, match="fortnight"):
        Lookback("fortnight", 1)


def test_decimal_arithmetic_matches_fractions_across_full_range(spark):
    rng = random.Random(1)
    unscaled = [
        rng.choice([1, -1]) * rng.randrange(10 ** rng.randrange(1, 39))
        for _ in range(4000)
    ]
    pairs = [
        *zip(unscaled[::2], unscaled[1::2]),
        (1, 3 * 10**13),
        (0, 1),
        (3 * 10**32, 5 * 10**32),
        (1 - 10**38, 10**38 - 1),
    ]
    for base in (value // 10 for value in unscaled[:300]):
        pairs += [
            (base * a, base * b + delta)
            for a, b in [(7, 3), (8, 9), (8, 1), (1, 1), (1, 0)]
            for delta in (-1, 0, 1)
        ]
    amounts = [(Decimal(f"{start}e-8"), Decimal(f"{end}e-8")) for start, end in pairs]
    result_df = spark.createDataFrame(
        amounts, "start decimal(38,8), stop decimal(38,8)"
    ).select(
        "start",
        "stop",
        decimals.growth("start", "stop"),
        decimals.difference("stop", "start"),
        decimals.sign_of_sum((3, "start"), (-7, "stop")),
    )
    for start, stop, growth, difference, sign in result_df.collect():
        start, stop = Fraction(start), Fraction(stop)
        assert difference == (stop - start if abs(stop - start) < 10**30 else None)
        assert sign == (start * 3 > stop * 7) - (start * 3 < stop * 7)
        is_representable = start and abs(stop / start) < 10**32
        assert growth == (
            Fraction(int((stop - start) / start * 10**6), 10**6)
            if is_representable
            else None
        ), (start, stop)
