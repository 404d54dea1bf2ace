"""Per-ticker models, with one Spark job to train them all and one to score them.

Each ticker has one row per hour of the period regardless of its raw row count, so groups are bounded, unskewed
and fit in one task. Nothing is collected to the driver: models are written to a table and read back for scoring.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from signalcast.models import boosting, tasks
from signalcast.models.model import PROBS_TYPE, Model, describe, explode_scored_segments
from signalcast.models.params import ERROR, BoostingParams
from signalcast.operators.lags import Signals
from signalcast.storage.table import StoredTable
from signalcast.storage.workspace import materialize

PARTITION_PREFIX = "ticker-"

# Training is expensive relative to its input size, so use a high, explicit partition count that AQE won't coalesce.
TASKS_PER_CORE = 4


def _group_by_ticker(df: DataFrame) -> GroupedData:
    n_partitions = TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_partitions, "ticker").groupBy("ticker")


def fit_and_score(
    examples: Signals, n_classes: int, params: BoostingParams, path: str
) -> DataFrame:
    """Train one model per ticker, save the models to ``path`` partitioned by ticker, and score each ticker's rows.

    Each model is identical to the result of running ``boosting.fit`` on that ticker alone.
    """
    if params.metric != ERROR:
        raise ValueError("per-ticker models stop on their held-out error")
    n_signals = len(examples.names)
    lags = examples.lags

    def fit_ticker(key: tuple, segments: pa.Table, bounds: pa.Table) -> pa.Table:
        signal_bounds = zip(bounds["signal"].to_pylist(), bounds["bounds"].to_pylist())
        context = tasks.TrainingContext(
            params,
            n_classes,
            lags,
            tasks.build_cut_matrix(signal_bounds, n_signals, params.max_bins),
        )
        nodes = tasks.fit_in_task(context, segments)
        return nodes.append_column("ticker", pa.repeat(key[0], nodes.num_rows))

    def score_ticker(segments: pa.Table, nodes: pa.Table) -> pa.Table:
        scoring_trees = tasks.get_scoring_trees(nodes, n_classes, params)
        probs = tasks.score_segments(
            scoring_trees, segments["history"].combine_chunks(), n_signals, lags
        )
        return segments.select(["ticker", "hours"]).append_column("probs", probs)

    examples = examples.transform(materialize)
    segments = materialize(examples.segments())
    grouped_segments = _group_by_ticker(
        segments.select("ticker", *boosting.training_columns(examples))
    )
    grouped_bounds = _group_by_ticker(
        boosting.compute_bin_bounds(examples, params.max_bins, ["ticker"])
    )
    model_table = StoredTable(
        segments.sparkSession, path, F.concat(F.lit(PARTITION_PREFIX), "ticker")
    )
    model_table.overwrite(
        grouped_segments.cogroup(grouped_bounds).applyInArrow(
            fit_ticker, f"{tasks.NODE_SCHEMA}, ticker string"
        ),
        describe(examples.names, lags, n_classes, params, {}),
    )

    schema = segments.select("ticker", "hours").schema.add(
        "probs", DataType.fromDDL(PROBS_TYPE)
    )
    scored_df = (
        _group_by_ticker(segments)
        .cogroup(_group_by_ticker(model_table.read()))
        .applyInArrow(score_ticker, schema)
    )
    return explode_scored_segments(scored_df, ("ticker",))


def load(spark: SparkSession, path: str, ticker: str) -> Model:
    """Load one ticker's saved model."""
    return Model.load(spark, path, PARTITION_PREFIX + ticker)
