"""The price labelling job."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from signalcast import defaults
from signalcast.operators import prices
from signalcast.period import Period
from signalcast.sources import inputs
from signalcast.storage import sinks


def label_prices(
    spark: SparkSession,
    bars: str,
    start: datetime | str = defaults.PERIOD.start,
    end: datetime | str = defaults.PERIOD.end,
    threshold: float = defaults.MOVE_THRESHOLD,
    output: str | None = None,
) -> DataFrame:
    """Compute hourly labels from minute bars, and save them as ``<output>/labels`` if ``output`` is given."""
    period = Period(start, end)
    labels = prices.label_hours(inputs.read_bars(spark, bars), period, threshold)
    return sinks.save(labels, output, "labels") if output else labels
