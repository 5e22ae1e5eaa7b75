"""Tests for the audit trail and version reconstruction, checked against each version's stored tables."""

import pytest
from pyspark.sql import functions as F

from closebook import cli
from closebook.functions.dates import Lookback
from closebook.plans import history, maintenance
from closebook.schema import BAR_CHANGES, BARS, EXCHANGES, SYMBOLS
from closebook.scratch import materialize
from tests.support.compare import values
from tests.support.rows import bar, data_file, day, symbol

pytestmark = pytest.mark.usefixtures("scalable_plans")


def test_audit_trail_preserves_operation_order_within_commit(warehouse_of, capsys):
    warehouse = warehouse_of(
        data_files=[data_file(1, "/in/NYSE_1.csv")],
        symbols=[symbol(1, "AAA"), symbol(2, "BBB")],
        bars=[bar(key, 1, day(key), 10) for key in (1, 2, 3)],
    )
    with pytest.raises(ValueError, match="records no changes to bars"):
        history.get_audit_trail(warehouse, BARS)
    warehouse.record_changes()
    with pytest.raises(ValueError, match="records no changes to exchanges"):
        history.get_audit_trail(warehouse, EXCHANGES)
    assert values(history.get_audit_trail(warehouse, BARS)) == []

    with warehouse.change("tidy") as change:
        for updates in (
            {"close": F.lit(11), "volume": F.lit(None).cast("int")},
            {"changed_by": F.lit("desk")},
        ):
            change.update(
                BARS,
                materialize(
                    change.read(BARS).filter("bar_id = 1").withColumns(updates)
                ),
            )
        change.delete(BARS, materialize(change.read(BARS).filter("bar_id < 3")))
        change.update(
            SYMBOLS, materialize(change.read(SYMBOLS).withColumn("name", F.lit("Acme")))
        )
    audit_columns = (
        "bar_id",
        "revision",
        "action",
        "job",
        "from_version",
        "until_version",
        "changed",
        "close",
    )
    assert values(history.get_audit_trail(warehouse, BARS), *audit_columns) == [
        (1, 0, "original", None, None, 3, None, 10),
        (1, 1, "updated", "tidy", 3, 3, "close,volume", 11),
        (1, 2, "updated", "tidy", 3, 3, "", 11),
        (1, 3, "deleted", "tidy", 3, None, None, 11),
        (2, 0, "original", None, None, 3, None, 10),
        (2, 1, "deleted", "tidy", 3, None, None, 10),
    ]
    assert cli.main(["audit-trail", warehouse.root, "symbols", "--id", "2"]) == 0
    output_rows = sorted(
        line.split(",")[:7] for line in capsys.readouterr().out.splitlines()[1:]
    )
    assert output_rows == [
        ["2", "0", "original", "", "", "3", ""],
        ["2", "1", "updated", "tidy", "3", "", "name"],
    ]


def test_reconstruct_version_skips_superseded_files_and_rejects_change_log_gaps(
    warehouse_of, capsys
):
    warehouse = warehouse_of(
        symbols=[symbol(1, "AAA")],
        bars=[bar(key, 1, day(key), 10) for key in (1, 2, 3)],
    )
    unlogged_version = maintenance.store_bars(warehouse, warehouse.read(BARS)).number
    warehouse.record_changes()
    for key in (1, 2):
        with warehouse.change("churn") as change:
            change.insert(
                BARS,
                change.read(BARS).filter("bar_id = 3").drop("bar_id"),
                ["trade_date"],
            )
            change.update(
                BARS,
                materialize(
                    change.read(BARS)
                    .filter("bar_id != 3")
                    .withColumn("close", F.lit(key))
                ),
            )
            change.delete(
                BARS,
                materialize(change.read(BARS).filter(F.col("bar_id").isin(key, 5))),
            )
            change.update(
                SYMBOLS,
                materialize(
                    change.read(SYMBOLS).withColumn("name", F.lit(f"Acme {key}"))
                ),
            )
    maintenance.compact(warehouse, BARS)
    maintenance.compact(warehouse, BAR_CHANGES)

    active_files = {
        *warehouse.read(BARS).inputFiles(),
        *warehouse.read(BAR_CHANGES).inputFiles(),
    }
    for version in range(unlogged_version + 1, warehouse.version.number + 1):
        bars_df = history.reconstruct_version(warehouse, BARS, version)
        assert (
            values(bars_df) == values(warehouse.as_of(version).read(BARS))
            and set(bars_df.inputFiles()) <= active_files
        )
    assert (
        cli.main(["rewind", warehouse.root, "symbols", str(unlogged_version + 2)]) == 0
    )
    assert ",AAA,Acme 1," in capsys.readouterr().out

    with pytest.raises(ValueError, match="not recorded"):
        history.reconstruct_version(warehouse, BARS, unlogged_version)
    overwrite_version = maintenance.store_bars(
        warehouse, warehouse.read(BARS).filter("bar_id = 3")
    ).number
    with pytest.raises(
        ValueError, match=f"Version {overwrite_version} wrote bars past the log"
    ):
        history.reconstruct_version(warehouse, BARS, overwrite_version - 1)
    assert values(
        history.reconstruct_version(warehouse, BARS, overwrite_version), "bar_id"
    ) == [(3,)]
    assert values(
        history.reconstruct_version(warehouse, SYMBOLS, unlogged_version + 1), "name"
    ) == [(None,)]


def test_restated_movers_classifies_each_correction_outcome(warehouse_of, capsys):
    closes = {1: 90, 2: 80, 3: 70, 4: 60, 5: 50}
    warehouse = warehouse_of(
        symbols=[symbol(key, f"T{key}") for key in closes],
        bars=[
            *(bar(key, key, day(0), 10) for key in closes),
            *(bar(10 + k, k, day(7), x) for k, x in closes.items()),
        ],
    )
    warehouse.record_changes()
    with warehouse.change("correct") as change:
        corrected_df = (
            change.read(BARS)
            .filter("bar_id IN (12, 14)")
            .withColumn("close", F.expr("if(bar_id = 12, 8, 65)"))
        )
        change.update(BARS, materialize(corrected_df))
        next_day_df = (
            change.read(BARS)
            .filter("bar_id = 15")
            .drop("bar_id")
            .withColumn("trade_date", F.lit(day(8)))
        )
        change.insert(BARS, next_day_df, ["symbol_id"])
    restated_df = history.get_restated_movers(warehouse, 2, Lookback("week", 1), 4)
    assert values(
        restated_df,
        "symbol",
        "reported_place",
        "restated_place",
        "restated_growth",
        "outcome",
    ) == [
        ("T1", 1, 1, 8, "confirmed"),
        ("T2", 2, None, None, "dropped"),
        ("T3", 3, 2, 6, "displaced"),
        ("T4", 4, 3, 5.5, "repriced"),
        ("T5", None, 4, 4, "entered"),
    ]
    assert cli.main(["restated-movers", warehouse.root, "2", "4", "week", "1"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 1 + 4
