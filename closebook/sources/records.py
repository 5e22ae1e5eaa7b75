"""Record layout definitions, and the Spark SQL that parses and validates lines against them."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from closebook.schema import MAX_TEXT_LENGTH

_MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)
_YEAR_PATTERN = r"(?!0000)\d{4}"
_ISO_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"


@dataclass(frozen=True)
class FieldParser:
    """A parser for one value format. ``parse`` maps a SQL string expression to a typed one that is null if invalid."""

    parse: Callable[[str], str]
    fault: str


def _strict_parser(
    pattern: str,
    sql_type: str,
    reject_reason: str,
    normalize: Callable[[str], str] = str,
) -> FieldParser:
    """Build a parser that checks ``pattern`` first, since Spark's casts accept padding, exponents and partial dates."""
    return FieldParser(
        lambda text: rf"CASE WHEN {text} RLIKE r'^(?:{pattern})\z' THEN try_cast({normalize(text)} AS {sql_type}) END",
        reject_reason,
    )


def _day_first_to_iso(text: str) -> str:
    month_expr = f"array_position(array{_MONTHS}, upper(substr({text}, 4, 3)))"
    return f"concat(substr({text}, 8), '-', {month_expr}, '-', substr({text}, 1, 2))"


SHORT_TEXT = FieldParser(
    lambda text: f"CASE WHEN length({text}) <= {MAX_TEXT_LENGTH} THEN {text} END",
    "too_long",
)
PLAIN_DECIMAL = _strict_parser(
    r"[+-]?(?=\.?\d)\d*(?:\.\d{0,8}0*)?", "decimal(38,8)", "bad_number"
)
INT = _strict_parser(r"[+-]?\d+", "int", "bad_number")
SMALLINT = _strict_parser(r"[+-]?\d+", "smallint", "bad_number")
TRUE_OR_FALSE = _strict_parser("true|false", "boolean", "bad_flag")
ISO_DATE = _strict_parser(_ISO_DATE_PATTERN, "date", "bad_date")
DAY_FIRST_DATE = _strict_parser(
    rf"\d\d-[A-Za-z]{{3}}-{_YEAR_PATTERN}", "date", "bad_date", _day_first_to_iso
)
DATE_OR_TIME = _strict_parser(
    f"{_ISO_DATE_PATTERN}(?: {_TIME_PATTERN})?", "timestamp_ntz", "bad_date"
)
ISO_TIME = _strict_parser(
    f"{_ISO_DATE_PATTERN}T{_TIME_PATTERN}", "timestamp_ntz", "bad_date"
)

# In priority order: a record that fails several checks is rejected with the first matching reason.
_REJECT_REASONS = (
    "field_count",
    "missing",
    "bad_date",
    "bad_number",
    "bad_flag",
    "too_long",
)


@dataclass(frozen=True)
class Field:
    """A record field, named after its column in the staging table."""

    name: str
    form: FieldParser
    required: bool = False


Layout = tuple[Field, ...]


def parse_lines(lines_df: DataFrame, layouts: Mapping[str, Layout]) -> DataFrame:
    """Add a typed column per field and a ``reason`` column that is null unless the record or file is rejected.

    Each line's ``values`` string array is parsed with the layout named in its ``layout`` column.
    """
    fields = list(
        dict.fromkeys(field for layout in layouts.values() for field in layout)
    )

    def build_layout_case(get_value: Callable[[Layout], int | None]) -> str:
        cases = [
            f"WHEN '{name}' THEN {get_value(layout)}"
            for name, layout in layouts.items()
            if get_value(layout) is not None
        ]
        return f"CASE layout {' '.join(cases)} END"

    def build_raw_field_expr(field: Field) -> str:
        index_expr = build_layout_case(
            lambda layout: layout.index(field) if field in layout else None
        )
        return f"nullif(get(values, {index_expr}), '') AS _{field.name}"

    checks_by_reason = {reason: [] for reason in _REJECT_REASONS}
    checks_by_reason["field_count"].append("NOT _complete")
    for field in fields:
        checks_by_reason[field.form.fault].append(
            f"(_{field.name} IS NOT NULL AND {field.name} IS NULL)"
        )
        if field.required:
            checks_by_reason["missing"].append(f"_{field.name} IS NULL")
    reject_cases = " ".join(
        f"WHEN {' OR '.join(checks)} THEN '{reason}'"
        for reason, checks in checks_by_reason.items()
        if checks
    )

    return (
        lines_df.selectExpr(
            "*",
            f"size(values) = {build_layout_case(len)} AS _complete",
            *map(build_raw_field_expr, fields),
        )
        .selectExpr(
            "*",
            *[
                f"{field.form.parse('_' + field.name)} AS {field.name}"
                for field in fields
            ],
        )
        .selectExpr(
            *[name for name in lines_df.columns if name not in ("problem", "values")],
            *[field.name for field in fields],
            f"CASE WHEN line_no = 0 THEN problem {reject_cases} ELSE problem END AS reason",
        )
    )
