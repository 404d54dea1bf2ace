"""Expressions for movement labels, the targets of both models, and predictions from class probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalcast.functions.numbers import is_finite

# Movement class names, ordered by class index.
CLASS_NAMES = ("steady", "up", "down")


def movement_label(scaled_return: Column, threshold: float) -> Column:
    """Label a return 1 above ``threshold``, -1 below ``-threshold``, and 0 otherwise, including when it is null."""
    return (
        F.when(scaled_return > threshold, 1)
        .when(scaled_return < -threshold, -1)
        .otherwise(0)
    )


def event_label(label: Column) -> Column:
    """Return 1 for a large move in either direction, otherwise 0."""
    return F.abs(label)


def class_index(label: Column) -> Column:
    """Map a movement label to its class index: 0 for steady, 1 for up and 2 for down."""
    return F.pmod(label, F.lit(len(CLASS_NAMES)))


def class_name(index: Column) -> Column:
    return F.get(F.lit(list(CLASS_NAMES)), index)


def has_all_classes(probs: Column) -> Column:
    """Check that the array contains exactly one finite number per class."""
    is_complete = probs.isNotNull() & (F.size(probs) == len(CLASS_NAMES))
    for index in range(len(CLASS_NAMES)):
        is_complete &= is_finite(F.get(probs, index))
    return is_complete


def argmax(probs: Column) -> Column:
    """Return the zero-based index of the maximum value. Ties resolve to the lowest index."""
    return (F.array_position(probs, F.array_max(probs)) - 1).cast("int")
