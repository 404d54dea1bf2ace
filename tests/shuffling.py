"""Test helpers for measuring Spark shuffle row counts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame


def _iter_plan_operators(node) -> Iterator:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif node.nodeName().endswith("QueryStage"):
        children = [node.plan()]
    else:
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
    for child in children:
        yield from _iter_plan_operators(child)


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute ``df`` and return the number of rows written by each shuffle in its physical plan."""
    df.collect()
    operators = _iter_plan_operators(df._jdf.queryExecution().executedPlan())
    return [
        node.longMetric("shuffleRecordsWritten").value()
        for node in operators
        if node.nodeName() == "Exchange"
    ]


@contextmanager
def recorded_shuffles() -> Iterator[list[int]]:
    """Record ``get_shuffle_row_counts`` for every DataFrame written or checkpointed inside the context."""
    counts: list[int] = []

    def patch_action(target_class: type, method_name: str):
        original_action = getattr(target_class, method_name)

        def recording_wrapper(self, *args, **kwargs):
            df = self._df if target_class is DataFrameWriter else self
            counts.extend(get_shuffle_row_counts(df.select("*")))
            return original_action(self, *args, **kwargs)

        return mock.patch.object(target_class, method_name, recording_wrapper)

    with patch_action(DataFrameWriter, "parquet"), patch_action(
        DataFrameWriter, "csv"
    ), patch_action(DataFrame, "checkpoint"):
        yield counts
