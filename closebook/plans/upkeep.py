"""Incremental maintenance of published tables, in the same commit that changes their source tables.

Updates are derived from the commit's signed changes, so their cost is proportional to what changed. They commit
atomically with those changes, so no change is lost or applied twice if a job is interrupted.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from closebook.plans.calendar import CALENDAR, adjust_calendar
from closebook.plans.editions import is_current, mark_current
from closebook.plans.prices import PERIODS, SERIES, adjust_periods, adjust_series
from closebook.plans.summary import SUMMARY, adjust_summary
from closebook.schema import BAR_CHANGES, SYMBOL_CHANGES
from closebook.sources.change import Change

_INCREMENTAL_UPDATERS = {
    CALENDAR: adjust_calendar,
    SUMMARY: adjust_summary,
    SERIES: adjust_series,
    PERIODS: adjust_periods,
}
_CHANGE_LOGS = (BAR_CHANGES, SYMBOL_CHANGES)


@contextmanager
def keeping_current(change: Change) -> Iterator[None]:
    """Keep up-to-date published tables in sync with a block that inserts, updates, deletes or compacts."""
    current_tables = [
        name for name in _INCREMENTAL_UPDATERS if is_current(change, name)
    ]
    segments_before = list(map(change.segments, _CHANGE_LOGS))
    yield
    for name in current_tables:
        if list(map(change.segments, _CHANGE_LOGS)) != segments_before:
            _INCREMENTAL_UPDATERS[name](
                change, *map(change.read_added, _CHANGE_LOGS, segments_before)
            )
        mark_current(change, name)
