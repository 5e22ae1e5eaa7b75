"""Lookback periods such as "six months" or "two weeks"."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date unit names and aliases follow SQL's DATEADD. Note that "y" and "w" mean days.
_MONTHS_PER_UNIT = {
    **dict.fromkeys(("year", "yy", "yyyy"), 12),
    **dict.fromkeys(("quarter", "qq", "q"), 3),
    **dict.fromkeys(("month", "mm", "m"), 1),
}
_DURATION_PER_UNIT = {
    **dict.fromkeys(("week", "wk", "ww"), timedelta(weeks=1)),
    **dict.fromkeys(
        ("day", "dd", "d", "dayofyear", "dy", "y", "weekday", "dw", "w"),
        timedelta(days=1),
    ),
    **dict.fromkeys(("hour", "hh"), timedelta(hours=1)),
    **dict.fromkeys(("minute", "mi", "n"), timedelta(minutes=1)),
    **dict.fromkeys(("second", "ss", "s"), timedelta(seconds=1)),
    **dict.fromkeys(("millisecond", "ms"), timedelta(milliseconds=1)),
}


@dataclass(frozen=True)
class Lookback:
    """A lookback period in date units. The unit is case-insensitive and the amount's sign is ignored."""

    unit: str
    amount: int

    def __post_init__(self) -> None:
        valid_units = [*_MONTHS_PER_UNIT, *_DURATION_PER_UNIT]
        if self.unit.lower() not in valid_units:
            raise ValueError(
                f"Unknown date unit {self.unit!r}. Use one of: {', '.join(valid_units)}."
            )

    def before(self, end_date: Column | str) -> Column:
        """Return the date one period before the start of ``end_date``, clamped to month end in shorter months."""
        unit = self.unit.lower()
        offset = -abs(self.amount)
        if unit in _MONTHS_PER_UNIT:
            return F.add_months(end_date, offset * _MONTHS_PER_UNIT[unit])
        return F.date_add(end_date, (offset * _DURATION_PER_UNIT[unit]).days)
