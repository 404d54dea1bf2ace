"""Derive closed orders, hourly volume and latest order states from a trading server's order exports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalcast.functions.times import hour_ceiling, hour_ending, parse_server_time
from signalcast.operators.rows import with_computed
from signalcast.operators.timeseries import forward_fill, build_spans
from signalcast.period import Period

VOLUME_KEYS = ("pair", "hour_ts")
VOLUME_COLUMNS = ("volume_sell", "volume_buy")


@dataclass(frozen=True)
class OrderFormat:
    """Format settings for a trading server's order exports."""

    time_format: str = "M/d/yyyy h:mm:ss a"
    open_mark: str = "1/1/0001 12:00:00 AM"
    hour_offset: int = -8
    lot_size: int = 100_000
    buy: str = "Buy"
    sell: str = "Sell"

    def to_utc(self, raw_time: Column) -> Column:
        """Parse a server timestamp to UTC; return null if it is malformed or the open-order sentinel."""
        return F.when(
            raw_time != self.open_mark,
            parse_server_time(raw_time, self.time_format, self.hour_offset),
        )

    def is_open(self) -> Column:
        return F.col("close_time").eqNullSafe(self.open_mark)

    def is_trade(self) -> Column:
        """Match buys and sells with a known size, excluding balance entries and malformed rows."""
        return F.col("side").isin(self.buy, self.sell) & F.col("lots").isNotNull()

    def may_be_closed(self) -> Column:
        """Return a closed-trade prefilter that needs no parsing, so it can be pushed down to a Parquet scan."""
        return self.is_trade() & (F.col("close_time") != self.open_mark)


STANDARD_FORMAT = OrderFormat()


def with_utc_times(
    orders: DataFrame, layout: OrderFormat = STANDARD_FORMAT
) -> DataFrame:
    """Add the UTC timestamps ``open_ts`` and ``close_ts``."""
    return with_computed(
        orders,
        open_ts=layout.to_utc(F.col("open_time")),
        close_ts=layout.to_utc(F.col("close_time")),
    )


def closed_orders(
    orders: DataFrame, layout: OrderFormat = STANDARD_FORMAT, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse trades with valid open and close times, passing through the ``keep`` columns. Duplicates are kept."""
    parsed = with_utc_times(orders.where(layout.may_be_closed()), layout)
    return parsed.where(
        F.col("open_ts").isNotNull() & F.col("close_ts").isNotNull()
    ).select(
        "order_id",
        "pair",
        (F.col("side") == layout.buy).cast("int").alias("is_buy"),
        (F.col("side") == layout.sell).cast("int").alias("is_sell"),
        F.round(F.col("lots") * layout.lot_size).cast("bigint").alias("units"),
        "open_ts",
        "close_ts",
        hour_ending(F.col("open_ts")).alias("open_hour"),
        hour_ending(F.col("close_ts")).alias("close_hour"),
        *keep,
    )


def with_order_volume(closed_orders: DataFrame) -> DataFrame:
    """Add each closed order's opening hour as ``hour_ts`` and its buy or sell volume; the other side is null.

    Units are integers, so their sums are exact and independent of row order.
    """
    units = F.col("units").cast("double")
    return closed_orders.select(
        "*",
        F.col("open_hour").alias("hour_ts"),
        F.when(F.col("is_sell") == 1, units).alias("volume_sell"),
        F.when(F.col("is_buy") == 1, units).alias("volume_buy"),
    )


def volume_aggs() -> list[Column]:
    """Return sums of the sell and buy volume from ``with_order_volume``. A side with no orders stays null."""
    return [F.sum(name).alias(name) for name in VOLUME_COLUMNS]


def add_volume(volume: DataFrame) -> DataFrame:
    """Sum per-order volumes or partial sums by pair and hour."""
    return volume.groupBy(*VOLUME_KEYS).agg(*volume_aggs())


def hourly_volume(
    orders: DataFrame, layout: OrderFormat = STANDARD_FORMAT
) -> DataFrame:
    """Compute units sold and bought per pair and opening hour in a single pass."""
    return add_volume(with_order_volume(closed_orders(orders, layout)))


def merge_states(states: DataFrame) -> DataFrame:
    """Deduplicate by order, taking all fields from the latest state and keeping the earliest export time."""
    state_cols = [
        name
        for name in states.columns
        if name not in ("order_id", "first_exported_at", "last_exported_at")
    ]
    merged = states.groupBy("order_id").agg(
        F.max_by(F.struct(*state_cols), "last_exported_at").alias("state"),
        F.min("first_exported_at").alias("first_exported_at"),
        F.max("last_exported_at").alias("last_exported_at"),
    )
    return merged.select("order_id", "state.*", "first_exported_at", "last_exported_at")


def get_latest_order_states(
    orders: DataFrame, layout: OrderFormat = STANDARD_FORMAT
) -> DataFrame:
    """Return each order's state from its latest export. Timestamps are parsed only after deduplication."""
    export_time_cols = [
        F.col("exported_at").alias("first_exported_at"),
        F.col("exported_at").alias("last_exported_at"),
    ]
    latest = merge_states(
        orders.select(
            "order_id",
            "pair",
            "side",
            "lots",
            "open_time",
            "close_time",
            *export_time_cols,
        )
    )
    return with_utc_times(latest, layout).select(
        "order_id",
        "pair",
        "side",
        "lots",
        layout.is_open().alias("is_open"),
        "open_ts",
        "close_ts",
        "first_exported_at",
        "last_exported_at",
    )


def compute_open_positions(
    states: DataFrame, period: Period, layout: OrderFormat = STANDARD_FORMAT
) -> DataFrame:
    """Compute long and short units held per pair at each hour of the period, from ``get_latest_order_states``.

    Each order emits a positive delta when it opens and a negative delta when it closes. Deltas are summed per
    hour and then accumulated, which avoids exploding an order into one row for every hour it is open.
    """
    units = F.round(F.col("lots") * layout.lot_size).cast("decimal(28,0)")
    has_valid_times = F.col("is_open") | (F.col("close_ts") >= F.col("open_ts"))
    trades = states.where(
        layout.is_trade() & has_valid_times & (F.col("open_ts") <= F.lit(period.end))
    )

    def build_delta(time_col: str, delta: Column) -> Column:
        return F.struct(F.col(time_col).alias("moment"), delta.alias("change"))

    sides = {"units_long": layout.buy, "units_short": layout.sell}
    hourly_deltas = (
        trades.select(
            "pair",
            "side",
            F.inline(
                F.array(build_delta("open_ts", units), build_delta("close_ts", -units))
            ),
        )
        .where(F.col("moment") <= F.lit(period.end))
        .groupBy(
            "pair",
            F.greatest(hour_ceiling(F.col("moment")), F.lit(period.start)).alias(
                "hour_ts"
            ),
        )
        .agg(
            *(
                F.sum(F.when(F.col("side") == side, F.col("change"))).alias(name)
                for name, side in sides.items()
            )
        )
    )
    cumulative_window = Window.partitionBy("pair").orderBy("hour_ts")
    positions = hourly_deltas.withColumn(
        "held",
        F.struct(
            *(
                F.sum(name).over(cumulative_window).cast("double").alias(name)
                for name in sides
            )
        ),
    )
    hourly_positions = forward_fill(
        build_spans(positions, ["pair"], "held", period.start, period.end),
        ["pair"],
        "held",
    )
    return hourly_positions.select("pair", "hour_ts", "held.*").fillna(0)
