"""The range of whole UTC hours that a job covers."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalcast.functions.times import from_epoch_hour

HOUR = timedelta(hours=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def as_utc(timestamp: datetime | str) -> datetime:
    """Convert a datetime or ISO 8601 string to a UTC datetime. Naive values are assumed to be UTC."""
    parsed = (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )
    return (
        parsed.replace(tzinfo=timezone.utc)
        if parsed.tzinfo is None
        else parsed.astimezone(timezone.utc)
    )


def hours_since_epoch(timestamp: datetime) -> int:
    """Return the number of hours from the Unix epoch to ``timestamp``, rounded down."""
    return (timestamp - EPOCH) // HOUR


def share_as_decimal(fraction: float) -> Decimal:
    """Convert a fraction to ``Decimal`` to avoid floating-point error, so ``ceil(0.07 * 100)`` is 7 and not 8."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share must lie between 0 and 1, got {fraction}")
    return Decimal(str(fraction))


@dataclass(frozen=True, init=False)
class Period:
    """An inclusive range of hours from ``start`` to ``end``, including weekends."""

    start: datetime
    end: datetime

    def __init__(self, start: datetime | str, end: datetime | str) -> None:
        object.__setattr__(self, "start", as_utc(start))
        object.__setattr__(self, "end", as_utc(end))
        if self.start > self.end:
            raise ValueError(f"the start {self.start} is after the end {self.end}")
        if (self.start - EPOCH) % HOUR or (self.end - EPOCH) % HOUR:
            raise ValueError(
                f"a period starts and ends on whole hours, got {self.start} to {self.end}"
            )

    @property
    def n_hours(self) -> int:
        return (self.end - self.start) // HOUR + 1

    def contains(self, timestamp: Column) -> Column:
        return timestamp.between(F.lit(self.start), F.lit(self.end))

    def hours(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one ``hour_ts`` row per hour of the period."""
        epoch_hours = spark.range(
            hours_since_epoch(self.start), hours_since_epoch(self.end) + 1
        )
        return epoch_hours.select(from_epoch_hour(F.col("id")).alias("hour_ts"))

    def week_names(self) -> list[str]:
        """Return the Monday of each week that overlaps the period, formatted as ``yyyy-MM-dd``."""
        monday = self.start.date() - timedelta(days=self.start.weekday())
        return [
            str(monday + timedelta(days=day))
            for day in range(0, (self.end.date() - monday).days + 1, 7)
        ]

    def tail_start(self, fraction: float) -> datetime:
        """Return the start of the period's last ``ceil(fraction * n_hours)`` hours."""
        return (
            self.end
            + HOUR
            - math.ceil(share_as_decimal(fraction) * self.n_hours) * HOUR
        )
