"""Signal screening: statistics that measure each signal's predictive power before model training."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalcast import defaults
from signalcast.functions.arrays import array_literal
from signalcast.functions.numbers import sum_squared_deviations
from signalcast.functions.times import from_epoch_hour, to_epoch_hour, hours
from signalcast.operators.lags import Signals
from signalcast.operators.signals import RETURN_SIGNAL
from signalcast.period import Period


def compute_keyword_lift(
    labels: DataFrame, counts: DataFrame, keywords: DataFrame, period: Period
) -> DataFrame:
    """Compute the lift in large-move probability in the hour after a news mention, per ticker and keyword.

    Only hours with a count are joined. An unflagged placeholder row per keyword is added at the period's first
    hour, so keywords that never occur still get a result row for each ticker.
    """
    is_event = F.col("label") != 0
    with_base_rate = labels.withColumn(
        "event_share", F.avg(is_event.cast("int")).over(Window.partitionBy("ticker"))
    )
    flags = counts.where(period.contains(F.col("hour_ts"))).select(
        "keyword",
        (F.col("hour_ts") + hours(1)).alias("hour_ts"),
        F.lit(True).alias("flagged"),
    )
    event_counts = (
        with_base_rate.join(
            flags.union(keywords.select("keyword", F.lit(period.start), F.lit(False))),
            "hour_ts",
        )
        .groupBy("ticker", "keyword", "event_share")
        .agg(
            F.count_if("flagged").alias("n_flagged"),
            F.count_if(F.col("flagged") & is_event).alias("n_events"),
        )
    )
    lift = F.try_divide(F.try_divide("n_events", "n_flagged"), "event_share")
    return event_counts.withColumn("lift", lift).drop("event_share")


def compute_lag_correlations(
    signals: Signals, target: str = RETURN_SIGNAL
) -> DataFrame:
    """Compute the correlation with the pass-through column ``target`` for each series, signal and lag.

    Applies ``lead`` to the target instead of ``lag`` to every signal, so each signal value is read once and added
    to the sums for all its lags. Zero padding before the start of a series does not affect those sums.
    """
    window = Window.partitionBy(*signals.keys)
    standardized = F.try_divide(
        F.col(target) - F.avg(target).over(window), F.stddev_pop(target).over(window)
    )
    leads = F.array(
        *(
            F.lead("z", lag).over(window.orderBy("hour_ts"))
            for lag in range(1, signals.lags + 1)
        )
    )

    def correlation(z: Column) -> Column:
        sum_of_squares = sum_squared_deviations(
            F.when(z.isNotNull(), F.col("value")), F.col("n")
        )
        return F.sum(F.col("value") * z) / F.sqrt(sum_of_squares * F.col("n"))

    by_lag = (
        signals.rows.withColumns({"n": F.count(target).over(window), "z": standardized})
        .withColumn("ahead", leads)
        .select(
            *signals.keys,
            "n",
            "ahead",
            F.posexplode("signals").alias("position", "value"),
        )
        .groupBy(*signals.keys, "n", "position")
        .agg(
            F.array(
                *(correlation(F.col("ahead")[index]) for index in range(signals.lags))
            ).alias("by_lag")
        )
    )
    return by_lag.select(
        "*", F.posexplode("by_lag").alias("index", "correlation")
    ).select(
        *signals.keys,
        F.get(array_literal(list(signals.names), "array<string>"), "position").alias(
            "signal_name"
        ),
        (F.col("index") + 1).alias("lag_hours"),
        "n",
        "correlation",
    )


def compute_drift(signals: Signals, test_start: datetime) -> DataFrame:
    """Compare the mean and fraction of zeros before and from ``test_start``, per series and signal.

    ``shift`` is the change in mean, in training-set standard deviations, or null if the training values are constant.
    A feed outage shows up as a jump in the fraction of zeros.
    """
    value = F.col("value")
    is_train = F.col("hour_ts") < F.lit(test_start)
    train = F.when(is_train, value)
    test = F.when(~is_train, value)
    n_train = F.count_if(is_train)
    signal_name = F.get(
        array_literal(list(signals.names), "array<string>"), "position"
    ).alias("signal_name")
    return (
        signals.rows.select(
            *signals.keys, "hour_ts", F.posexplode("signals").alias("position", "value")
        )
        .groupBy(*signals.keys, signal_name)
        .agg(
            F.avg(train).alias("train_mean"),
            F.avg(test).alias("test_mean"),
            (
                (F.avg(test) - F.avg(train))
                / F.sqrt(sum_squared_deviations(train, n_train) / n_train)
            ).alias("shift"),
            F.avg((train == 0).cast("double")).alias("train_zero_share"),
            F.avg((test == 0).cast("double")).alias("test_zero_share"),
        )
    )


def _build_offset_arrays(
    hourly: DataFrame, keys: Sequence[str], value: Column, offsets: range
) -> DataFrame:
    """Build a ``nearby`` array per key and hour with the value at each ``hour + offset``, or null if missing."""
    offset_values = F.array(
        *(F.sum(F.when(F.col("offset") == offset, value)) for offset in offsets)
    )
    return (
        hourly.withColumn(
            "offset", F.explode(array_literal(list(offsets), "array<int>"))
        )
        .groupBy(
            *keys,
            from_epoch_hour(to_epoch_hour(F.col("hour_ts")) - F.col("offset")).alias(
                "hour_ts"
            ),
        )
        .agg(offset_values.alias("nearby"))
    )


def correlate_interest_with_news(
    scores: DataFrame, counts: DataFrame, max_lag: int = defaults.LAG_HOURS
) -> DataFrame:
    """Correlate interest scores with the keyword's lagged headline count, per series and lag.

    The lags are packed into one array on the news side, so the much larger score table is joined only once.
    """
    news = counts.withColumnRenamed("keyword", "lowered")
    lagged_counts = _build_offset_arrays(
        news, ["lowered"], F.col("n").cast("double"), range(0, -max_lag - 1, -1)
    )
    score, n = F.col("score"), F.count("*")

    def correlation(headline_count: Column) -> Column:
        co_moment = (
            F.sum(score * headline_count) - F.sum(score) * F.sum(headline_count) / n
        )
        return co_moment / F.sqrt(
            sum_squared_deviations(score, n) * sum_squared_deviations(headline_count, n)
        )

    return (
        scores.withColumn("lowered", F.lower("keyword"))
        .join(lagged_counts, ["lowered", "hour_ts"], "left")
        .groupBy("geo", "keyword")
        .agg(
            n.alias("n"),
            F.array(
                *(correlation(F.col("nearby")[lag]) for lag in range(max_lag + 1))
            ).alias("by_lag"),
        )
        .select("*", F.posexplode("by_lag").alias("lag_hours", "correlation"))
        .select("geo", "keyword", "lag_hours", "n", "correlation")
    )


def compute_word_z_scores(
    word_counts: DataFrame, surprises: DataFrame, max_lag: int = defaults.LAG_HOURS
) -> DataFrame:
    """Return ``(word, z)``, scoring how well each word's hourly count predicts ``surprise`` at its best lag.

    ``surprises`` has one row per hour. ``z`` is the maximum correlation across lags times ``sqrt(n_hours)``. It is
    aggregated from non-zero counts only, so the dense word-by-hour table is never built.
    """
    n_hours, mean, stddev = surprises.agg(
        F.count("*"), F.avg("surprise"), F.stddev_pop("surprise")
    ).first()
    standardized = F.try_divide(F.col("surprise") - F.lit(mean), F.lit(stddev))
    leads = _build_offset_arrays(surprises, [], standardized, range(1, max_lag + 1))
    count = F.col("n").cast("double")
    max_co_moment = F.array_max(
        F.array(*(F.sum(count * F.col("nearby")[index]) for index in range(max_lag)))
    )
    z = max_co_moment / F.sqrt(sum_squared_deviations(count, F.lit(n_hours)))
    return word_counts.join(leads, "hour_ts").groupBy("word").agg(z.alias("z"))
