"""Helpers for array column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def array_literal(values: list, data_type: DataType | str) -> Column:
    """Convert a list, possibly empty or nested, to a single literal instead of one expression per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` reads it for every array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def count_at_most(sorted_array: Column, max_size: int, value: Column) -> Column:
    """Count the elements of an ascending literal array that are at most ``value``, using binary search."""
    strides = array_literal(
        [2**power for power in reversed(range(max_size.bit_length()))], "array<int>"
    )

    def search(target: Column) -> Column:
        def step(count: Column, stride: Column) -> Column:
            return F.when(
                F.get(sorted_array, count + stride - 1) <= target, count + stride
            ).otherwise(count)

        return F.aggregate(strides, F.lit(0), step)

    return evaluate_once(value, search)


def collect_map(key: Column | str, value: Column | str) -> Column:
    """Aggregate a group into a map. The group must have one row per key."""
    return F.map_from_entries(F.collect_list(F.struct(key, value)))


def values_at(keys: Column, mapping: Column, missing: float | None = None) -> Column:
    """Look up each of ``keys`` in order, defaulting to ``missing``. The map's keys must be a subset of ``keys``.

    Spark scans a map from the start on every lookup; zipping two maps takes linear time overall.
    """
    template = F.map_from_arrays(keys, keys)
    return F.map_values(
        F.map_zip_with(
            template,
            mapping,
            lambda _key, _left, value: F.coalesce(value, F.lit(missing)),
        )
    )
