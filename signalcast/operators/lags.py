"""Lagged features of hourly signals.

An hour's features are its series' signals one hour earlier, then two hours earlier, and so on. When a range
of hours is stored newest first in one flat array, those features are the values that directly follow the hour's
own. Lags therefore need no window function, and a shuffle moves each value about once instead of once per lag.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalcast import defaults
from signalcast.functions.arrays import array_literal
from signalcast.functions.times import to_epoch_hour

# Series are split into two-week segments, which distributes even a single long series across many tasks.
SEGMENT_HOURS = 336


def get_segment_index(epoch_hour: Column) -> Column:
    return F.floor(epoch_hour / SEGMENT_HOURS)


def explode_affected_segments(lags: int) -> Column:
    """Generate a row for each segment that contains ``hour_ts`` or an hour that uses it as a lag."""
    epoch_hour = to_epoch_hour(F.col("hour_ts"))
    return F.explode(
        F.sequence(get_segment_index(epoch_hour), get_segment_index(epoch_hour + lags))
    )


def feature_names(signal_names: Sequence[str], lags: int) -> list[str]:
    """Return ``<signal>_<lag>`` for every feature, in feature order."""
    return [f"{name}_{lag}" for lag in range(1, lags + 1) for name in signal_names]


@dataclass(frozen=True)
class Signals:
    """Hourly series without gaps or duplicates, and the names of their signals.

    ``rows`` has the series ``keys``, ``hour_ts``, a non-null ``signals`` array in the order of ``names``,
    and any other columns, which are passed through. ``shared`` names the signals that depend only on the hour.
    Training processes those once for all series; listing too many or too few affects performance but not the model.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    names: tuple[str, ...]
    lags: int = defaults.LAG_HOURS
    shared: frozenset[str] = frozenset()

    @property
    def feature_names(self) -> list[str]:
        return feature_names(self.names, self.lags)

    @property
    def n_features(self) -> int:
        return len(self.names) * self.lags

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Signals:
        return replace(self, rows=func(self.rows))

    def where(self, condition: Column) -> Signals:
        """Filter to a subset of series or to one contiguous range of hours."""
        return replace(self, rows=self.rows.where(condition))

    def only(self, names: Sequence[str]) -> Signals:
        """Select a subset of the signals by name."""
        positions = array_literal(
            [self.names.index(name) for name in names], "array<int>"
        )
        selected = F.transform(positions, lambda position: F.get("signals", position))
        return replace(
            self, rows=self.rows.withColumn("signals", selected), names=tuple(names)
        )

    def segments(self, n_partitions: int | None = None) -> DataFrame:
        """Return one row per series and ``segment``, with two arrays ordered from the newest hour to the oldest.

        ``hours`` holds the passthrough columns of the segment's hours. ``history`` holds their signals followed by
        those of the preceding ``lags`` hours, zero-padded before the start of the series.
        """
        n_signals = len(self.names)
        epoch_hour = to_epoch_hour(F.col("hour_ts"))
        passthrough_cols = [
            name for name in self.rows.columns if name not in (*self.keys, "signals")
        ]
        entry = F.struct(
            epoch_hour.alias("hour_no"),
            "signals",
            F.struct(*passthrough_cols).alias("carried"),
        )
        entries = self.rows.select(
            *self.keys,
            entry.alias("entry"),
            explode_affected_segments(self.lags).alias("segment"),
        )
        if n_partitions:
            entries = entries.repartition(n_partitions, *self.keys, "segment")
        grouped = entries.groupBy(*self.keys, "segment").agg(
            F.sort_array(F.collect_list("entry"), asc=False).alias("entries"),
            F.count_if(get_segment_index(F.col("entry.hour_no")) == F.col("segment"))
            .cast("int")
            .alias("n_own"),
        )
        padding = F.array_repeat(
            F.lit(0.0), (F.col("n_own") + self.lags - F.size("entries")) * n_signals
        )
        return grouped.where(F.col("n_own") > 0).select(
            *self.keys,
            "segment",
            F.slice("entries.carried", 1, F.col("n_own")).alias("hours"),
            F.concat(F.flatten("entries.signals"), padding).alias("history"),
        )

    def _hours_with(
        self, segments: DataFrame, name: str, first_lag: int, n_hours: int
    ) -> DataFrame:
        """Explode ``segments`` into hourly rows; column ``name`` holds ``n_hours`` of signals from ``first_lag`` back."""
        hours = segments.select(
            *self.keys, "history", F.posexplode("hours").alias("age", "hour")
        )
        values = F.slice(
            "history",
            (F.col("age") + first_lag) * len(self.names) + 1,
            n_hours * len(self.names),
        )
        return hours.select(*self.keys, "hour.*", values.alias(name))

    def read_from(self, segments: DataFrame) -> Signals:
        """Return the same signals, read from their stored ``segments`` to avoid recomputing them."""
        return replace(self, rows=self._hours_with(segments, "signals", 0, 1))

    def lag_features(self, segments: DataFrame | None = None) -> DataFrame:
        """Return all rows, or those of the given ``segments``, with ``signals`` replaced by lagged ``features``."""
        return self._hours_with(
            self.segments() if segments is None else segments, "features", 1, self.lags
        )
