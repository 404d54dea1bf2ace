"""Join signal sources to the hourly labels.

Each source is unique per hour, or per ticker and hour, so the joins never fan out. There are no join hints:
Spark decides whether to broadcast based on size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalcast.functions.numbers import is_finite
from signalcast.operators import wide
from signalcast.operators.dictionary import MAX_SIGNALS
from signalcast.operators.lags import Signals
from signalcast.operators.rows import collect_bounded
from signalcast.period import Period
from signalcast.storage.workspace import materialize

TICKER_HOUR_KEYS = ["ticker", "hour_ts"]

RETURN_SIGNAL = "return_scaled"
EVENT_SIGNAL = "event_prob"
VOLUME_SIGNALS = ("volume_buy", "volume_sell")
SCORE_SUFFIX = "_score"


@dataclass(frozen=True)
class MovementSources:
    """Optional movement model inputs in addition to returns. Omitted sources add no signals.

    ``interest`` is ``(keyword, hour_ts, score)`` for one region, ``events`` is ``(ticker, hour_ts, event_prob)``
    and ``volume`` is ``(pair, hour_ts, volume_sell, volume_buy)``. Input with more than ``max_signals`` interest
    series is rejected.
    """

    interest: DataFrame | None = None
    events: DataFrame | None = None
    volume: DataFrame | None = None
    max_signals: int = MAX_SIGNALS

    def materialized(self) -> MovementSources:
        """Return a copy with each source materialized, for jobs that read them more than once."""
        provided = {
            name: df for name, df in vars(self).items() if isinstance(df, DataFrame)
        }
        return replace(self, **{name: materialize(df) for name, df in provided.items()})


def get_latest_event_probs(forecast_log: DataFrame) -> DataFrame:
    """Return the latest finite event probability logged by any model, per ticker and hour."""
    finite = forecast_log.where(is_finite(F.col("event_prob")))
    return finite.groupBy(*TICKER_HOUR_KEYS).agg(
        F.max_by("event_prob", "entry_id").alias(EVENT_SIGNAL)
    )


def news_signals(counts: DataFrame, keywords: Sequence[str], period: Period) -> Signals:
    """Build the event model's signals: keyword counts for every hour of the period, shared by all tickers."""
    vectors = wide.build_hourly_vectors(
        counts.where(period.contains(F.col("hour_ts"))), "n", keywords
    )
    hourly = period.hours(counts.sparkSession).join(vectors, "hour_ts", "left")
    return Signals(
        hourly.select("hour_ts", wide.vector_or_zeros(len(keywords)).alias("signals")),
        (),
        tuple(keywords),
    )


def movement_signals(
    labels: DataFrame, sources: MovementSources, period: Period
) -> Signals:
    """Build the movement model's signals: return, interest scores, event probability, and buy and sell volume.

    Missing values are filled with 0. ``label`` and the original ``return_scaled`` are passed through unchanged.
    """
    in_period = period.contains(F.col("hour_ts"))
    joined = labels.where(in_period).select(*TICKER_HOUR_KEYS, "label", RETURN_SIGNAL)

    def zero_filled_array(*columns: str):
        return F.array(*(F.coalesce(column, F.lit(0.0)) for column in columns))

    names = [RETURN_SIGNAL]
    arrays = [zero_filled_array(RETURN_SIGNAL)]
    shared_names = []
    if sources.interest is not None:
        series = sources.interest.select("keyword").distinct()
        keywords = sorted(
            row.keyword
            for row in collect_bounded(
                series, sources.max_signals, "series for one model"
            )
        )
        vectors = wide.build_hourly_vectors(
            sources.interest.where(in_period), "score", keywords
        )
        joined = joined.join(vectors, "hour_ts", "left")
        shared_names = [keyword + SCORE_SUFFIX for keyword in keywords]
        names += shared_names
        arrays.append(wide.vector_or_zeros(len(keywords)))
    if sources.events is not None:
        joined = joined.join(
            sources.events.where(in_period).select(*TICKER_HOUR_KEYS, EVENT_SIGNAL),
            TICKER_HOUR_KEYS,
            "left",
        )
        names.append(EVENT_SIGNAL)
        arrays.append(zero_filled_array(EVENT_SIGNAL))
    if sources.volume is not None:
        joined = joined.join(
            sources.volume.where(in_period).withColumnRenamed("pair", "ticker"),
            TICKER_HOUR_KEYS,
            "left",
        )
        names += VOLUME_SIGNALS
        arrays.append(zero_filled_array(*VOLUME_SIGNALS))
    rows = joined.select(
        *TICKER_HOUR_KEYS, "label", RETURN_SIGNAL, F.concat(*arrays).alias("signals")
    )
    return Signals(rows, ("ticker",), tuple(names), shared=frozenset(shared_names))


def event_features(labels: DataFrame, news: Signals) -> DataFrame:
    """Join hourly labels to lagged keyword counts, which are computed once per hour rather than per ticker."""
    return labels.join(news.lag_features(), "hour_ts").select(
        *TICKER_HOUR_KEYS, "label", "features"
    )


def as_training_vectors(features: DataFrame) -> DataFrame:
    """Convert the ``features`` array to the vector type that MLlib estimators expect."""
    return features.withColumn("features", array_to_vector("features"))


def join_hourly_sources(
    labels: DataFrame, news: Signals, sources: MovementSources, period: Period
) -> DataFrame:
    """Join each source's unlagged values to the hourly labels as named columns. All ``sources`` are required."""
    movement = movement_signals(labels, sources, period)

    def signal_column(name: str):
        return F.col("signals")[movement.names.index(name)].alias(name)

    counts = news.rows.select(
        "hour_ts", F.col("signals").cast("array<bigint>").alias("news_counts")
    )
    return movement.rows.join(counts, "hour_ts").select(
        *TICKER_HOUR_KEYS,
        "label",
        signal_column(RETURN_SIGNAL),
        "news_counts",
        F.slice("signals", 2, movement.names.index(EVENT_SIGNAL) - 1).alias(
            "interest_scores"
        ),
        *map(signal_column, (EVENT_SIGNAL, *VOLUME_SIGNALS)),
    )


def compute_monthly_coverage(
    labels: DataFrame, counts: DataFrame, sources: MovementSources
) -> DataFrame:
    """Count the hours with an observed value in each source, per ticker and month. All ``sources`` are required."""
    hours_by_source = {
        "n_news": counts.select("hour_ts").distinct(),
        "n_interest": sources.interest.where(F.col("score") > 0)
        .select("hour_ts")
        .distinct(),
        "n_volume": sources.volume.select(F.col("pair").alias("ticker"), "hour_ts"),
        "n_event": sources.events.select(*TICKER_HOUR_KEYS),
    }
    joined = labels.select(*TICKER_HOUR_KEYS, F.col("observed").alias("n_price"))
    for name, hours in hours_by_source.items():
        joined = joined.join(hours.withColumn(name, F.lit(True)), hours.columns, "left")
    return joined.groupBy(
        "ticker", F.trunc(F.to_date("hour_ts"), "month").alias("month_start")
    ).agg(
        F.count("*").alias("n_hours"),
        *(
            F.count_if(name).alias(name)
            for name in ("n_price", "n_volume", "n_news", "n_interest", "n_event")
        ),
    )
