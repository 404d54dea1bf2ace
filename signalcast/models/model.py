"""Scoring, persistence and feature importance for a fitted model."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalcast.functions.arrays import array_literal
from signalcast.models import tasks
from signalcast.models.params import BoostingParams
from signalcast.models.trees import LEAF
from signalcast.operators.lags import Signals, feature_names
from signalcast.storage.table import StoredTable

PROBS_TYPE = "array<array<double>>"


class FeatureMismatchError(ValueError):
    """Raised when the input features differ from those the model was trained on."""


def explode_scored_segments(segments: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Explode each segment's parallel ``hours`` and ``probs`` arrays into one row per hour."""
    return segments.select(*keys, F.inline(F.arrays_zip("hours", "probs"))).select(
        *keys, "hours.*", "probs"
    )


def describe(
    signal_names: tuple[str, ...],
    lags: int,
    n_classes: int,
    params: BoostingParams,
    notes: Mapping[str, Any],
) -> dict[str, Any]:
    """Build the metadata saved alongside a model's nodes."""
    return {
        "signal_names": signal_names,
        "feature_names": feature_names(signal_names, lags),
        "lags": lags,
        "n_classes": n_classes,
        "params": asdict(params),
        "notes": dict(notes),
    }


@dataclass(frozen=True)
class Model:
    """Gradient-boosted trees over lagged signals. Model size is bounded by ``params``, regardless of data size.

    ``notes`` is saved with the model and records how its training data was built.
    """

    signal_names: tuple[str, ...]
    lags: int
    n_classes: int
    params: BoostingParams
    nodes: pa.Table
    notes: Mapping[str, Any] = field(default_factory=dict)

    @property
    def feature_names(self) -> list[str]:
        return feature_names(self.signal_names, self.lags)

    def check_features(self, signals: Signals) -> None:
        """Validate that ``signals`` match the training features, since trees reference features by position."""
        if signals.feature_names != self.feature_names:
            missing = [name for name in self.signal_names if name not in signals.names]
            unknown = [name for name in signals.names if name not in self.signal_names]
            raise FeatureMismatchError(
                "the features differ from the model's in their signals, order or lags; "
                f"missing signals: {missing}, unknown signals: {unknown}"
            )

    def score(self, signals: Signals, segments: DataFrame | None = None) -> DataFrame:
        """Score ``signals``, or only the given ``segments``, replacing the signal values with ``probs``."""
        self.check_features(signals)
        scoring_trees = tasks.get_scoring_trees(self.nodes, self.n_classes, self.params)
        n_signals = len(self.signal_names)
        lags = self.lags

        @F.arrow_udf(PROBS_TYPE)
        def predict_probabilities(history: pa.Array) -> pa.Array:
            return tasks.score_segments(scoring_trees, history, n_signals, lags)

        segments_df = signals.segments() if segments is None else segments
        return explode_scored_segments(
            segments_df.withColumn("probs", predict_probabilities("history")),
            signals.keys,
        )

    def node_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.nodes, tasks.NODE_SCHEMA)

    def split_counts(self, spark: SparkSession) -> DataFrame:
        """Count the splits on each feature across all rounds and classes. Unused features are omitted."""
        n_signals = len(self.signal_names)
        signal = F.get(
            array_literal(list(self.signal_names), "array<string>"),
            F.col("feature") % n_signals,
        )
        lag = (F.floor(F.col("feature") / n_signals) + 1).cast("int")
        counts_df = (
            self.node_table(spark)
            .where(F.col("feature") != LEAF)
            .groupBy("feature")
            .count()
        )
        return counts_df.select(
            F.concat_ws("_", signal, lag).alias("feature_name"),
            signal.alias("signal_name"),
            lag.alias("lag_hours"),
            F.col("count").alias("n_splits"),
        )

    def top_features(self, spark: SparkSession, top_n: int = 50) -> DataFrame:
        """Return the ``top_n`` features by split count, with their 1-based rank in ``place``."""
        entry = F.struct((-F.col("n_splits")).alias("rank"), "*").alias("entry")
        top_df = self.split_counts(spark).select(entry).orderBy("entry").limit(top_n)
        ranked_df = top_df.agg(
            F.sort_array(F.collect_list("entry")).alias("entries")
        ).select(F.posexplode("entries"))
        return ranked_df.select((F.col("pos") + 1).alias("place"), "col.*").drop("rank")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the nodes and metadata in one atomic commit, so readers never see a partial model."""
        metadata = describe(
            self.signal_names, self.lags, self.n_classes, self.params, self.notes
        )
        StoredTable(spark, path).overwrite(self.node_table(spark), metadata)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, partition: str | None = None
    ) -> Model:
        """Load a saved model, optionally from one ``partition`` of a multi-model table."""
        table = StoredTable(spark, path)
        nodes = table.read(None if partition is None else [partition]).toArrow()
        if not nodes.num_rows:
            raise FileNotFoundError(f"{path} holds no model {partition or ''}")
        metadata = table.notes()
        params = BoostingParams(**metadata["params"])
        return cls(
            tuple(metadata["signal_names"]),
            metadata["lags"],
            metadata["n_classes"],
            params,
            nodes,
            metadata["notes"],
        )
