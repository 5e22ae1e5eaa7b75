"""Warehouse reports and derived tables published for downstream consumers."""

import logging
from decimal import Decimal

from pyspark.sql import DataFrame

from closebook.models import symbol_types, volume
from closebook.operators import companies, movers, reconcile
from closebook.plans.calendar import read_current_calendar
from closebook.schema import (
    BARS,
    DATA_FILES,
    EXCHANGES,
    SOURCES,
    STAGE_SYMBOLS,
    SYMBOLS,
)
from closebook.sources.warehouse import Warehouse


def top_movers(
    warehouse: Warehouse,
    exchange: str | int,
    count: int,
    unit: str,
    interval: int,
    min_price: Decimal | int = 0,
) -> DataFrame:
    """Return the top-movers report, using the published trading calendar if it is up to date."""
    tables = [warehouse.read(table) for table in (BARS, SYMBOLS, EXCHANGES)]
    calendar_kwargs = {
        "calendar": read_current_calendar(warehouse),
        "span": warehouse.date_span(BARS),
    }
    return movers.rank_top_movers(
        *tables, exchange, count, unit, interval, min_price, **calendar_kwargs
    )


def read_price_history(warehouse: Warehouse, company: str) -> DataFrame:
    """Return all bars for a company in date order, reading only the partitions for its listings' id ranges."""
    symbols, sources, exchanges = map(warehouse.read, (SYMBOLS, SOURCES, EXCHANGES))
    bars = warehouse.read(
        BARS, ranges=BARS.ranges.of(companies.get_company_listings(symbols, company))
    )
    return companies.get_price_history(bars, symbols, sources, exchanges, company)


def publish_name_history(warehouse: Warehouse) -> DataFrame:
    """Build each listing's name history from the staged symbol lists and write it to ``symbol_name_history``."""
    with warehouse.change("publish_name_history") as change:
        history = reconcile.build_name_history(
            change.read(STAGE_SYMBOLS), change.read(DATA_FILES)
        )
        return change.publish("symbol_name_history", history)


def publish_proposed_types(warehouse: Warehouse) -> DataFrame:
    """Write ``proposed_types`` and ``proposed_types_accuracy``, and return the predictions. Symbols are not modified."""
    with warehouse.change("publish_proposed_types") as change:
        predictions = change.publish(
            "proposed_types",
            symbol_types.predict_types(change.read(SYMBOLS), change.read(BARS)),
        )
        _log_metrics(
            change.publish(
                "proposed_types_accuracy",
                symbol_types.evaluate_holdout_accuracy(predictions),
            )
        )
    return predictions


def publish_volume_forecasts(warehouse: Warehouse) -> DataFrame:
    """Write ``volume_forecasts`` and ``volume_forecast_errors``, and return the forecasts."""
    with warehouse.change("publish_volume_forecasts") as change:
        forecasts = change.publish(
            "volume_forecasts", volume.forecast_volume(change.read(BARS))
        )
        _log_metrics(
            change.publish(
                "volume_forecast_errors", volume.evaluate_forecasts(forecasts)
            )
        )
    return forecasts


def _log_metrics(metrics: DataFrame) -> None:
    logging.getLogger(__name__).info("Held-out results: %s", metrics.first().asDict())
