"""ROC curves, AUC and accuracy metrics for any scored DataFrame.

``cases`` is a DataFrame of samples, each with a ``score`` and the counts of ``positives`` and ``negatives`` at
that score. A single group, such as one model's train split, may contain most of the rows and as many distinct
scores, so these operators avoid sorting a large group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalcast.functions.arrays import array_literal
from signalcast.functions.classes import CLASS_NAMES, class_name
from signalcast.operators.rows import with_running_totals, with_range_slices

MICRO_AVERAGE = "micro"

# A group of up to this many rows may be sorted in one task.
UNSLICED_ROWS = 1_000_000

# Each class's scores are summarised by SKETCH_POINTS quantiles, each with a rank error of 1 / SKETCH_ACCURACY.
# The error of the estimated AUC is then at most 1 / SKETCH_POINTS + 2 / SKETCH_ACCURACY.
SKETCH_POINTS = 500
SKETCH_ACCURACY = 2_000


def _label_indicators(is_positive: Column) -> list[Column]:
    return [
        is_positive.cast("bigint").alias("positives"),
        (~is_positive).cast("bigint").alias("negatives"),
    ]


def build_binary_samples(
    scored: DataFrame, keys: Sequence[str], score: str, is_positive: Column
) -> DataFrame:
    """Build one binary classification sample per row."""
    return scored.select(
        *keys, F.col(score).alias("score"), *_label_indicators(is_positive)
    )


def build_one_vs_rest_samples(
    scored: DataFrame, keys: Sequence[str], probs: Column, label_col: str
) -> DataFrame:
    """Build one sample per row and ``class_index``, labelled positive for the row's true class."""
    exploded = scored.select(
        *keys,
        F.col(label_col).alias("truth"),
        F.posexplode(probs).alias("class_index", "score"),
    )
    return exploded.select(
        *keys,
        "class_index",
        "score",
        *_label_indicators(F.col("class_index") == F.col("truth")),
    )


def with_curve_names(cases: DataFrame) -> DataFrame:
    """Add ``curve_name``, emitting each one-vs-rest sample for both its class curve and the micro-average."""
    return cases.withColumn(
        "curve_name",
        F.explode(F.array(class_name(F.col("class_index")), F.lit(MICRO_AVERAGE))),
    )


def _label_count_aggs() -> list[Column]:
    return [
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
    ]


def _compute_cumulative_counts(cases: DataFrame, keys: Sequence[str]) -> DataFrame:
    per_score = cases.groupBy(*keys, "score").agg(*_label_count_aggs())
    return with_running_totals(
        per_score, keys, F.desc("score"), {"tp": "positives", "fp": "negatives"}
    )


def roc_curve(cases: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute TP/FP counts and rates at or above each distinct score, per group. Collinear points are kept."""
    return _compute_cumulative_counts(cases, keys).select(
        *keys,
        F.col("score").alias("threshold"),
        "tp",
        "fp",
        F.try_divide("tp", "tp_total").alias("tpr"),
        F.try_divide("fp", "fp_total").alias("fpr"),
    )


def average_precision(cases: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute average precision per group; the result is null for groups with no positives."""
    precision = F.try_divide("tp", F.col("tp") + F.col("fp"))
    avg_precision = F.try_divide(
        F.sum(F.col("positives") * precision), F.sum("positives")
    )
    return (
        _compute_cumulative_counts(cases, keys)
        .groupBy(*keys)
        .agg(avg_precision.alias("average_precision"))
    )


def compute_calibration(
    cases: DataFrame, keys: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute the mean score, fraction of positives and Brier score per group and probability bin.

    Bins are equal-width and zero-indexed; scores outside [0, 1] are assigned to the nearest bin.
    """
    score = F.col("score")
    n = F.col("positives") + F.col("negatives")
    bin_index = F.floor(
        F.greatest(F.least(score * n_bins, F.lit(n_bins - 1)), F.lit(0))
    ).cast("int")
    squared_error = (
        F.col("positives") * (1 - score) ** 2 + F.col("negatives") * score**2
    )
    return cases.groupBy(*keys, bin_index.alias("band")).agg(
        F.sum(n).alias("n"),
        (F.sum(score * n) / F.sum(n)).alias("mean_score"),
        (F.sum("positives") / F.sum(n)).alias("positive_share"),
        (F.sum(squared_error) / F.sum(n)).alias("brier_score"),
    )


def _merge_concordant_counts(
    partial_counts: DataFrame, keys: Sequence[str], sort_order: Column
) -> DataFrame:
    """Merge concordant pair counts (``wins``) across consecutive score ranges, ordered highest score first.

    Each positive also forms a concordant pair with every negative in a later range.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(sort_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_positives = F.coalesce(
        F.sum("positives").over(preceding_window), F.lit(0)
    ).cast("double")
    pair_counts = partial_counts.withColumn(
        "wins", F.col("wins") + preceding_positives * F.col("negatives")
    )
    return pair_counts.groupBy(*keys).agg(
        *_label_count_aggs(), F.sum("wins").alias("wins")
    )


def _count_tied_pairs(cases: DataFrame, keys: Sequence[str]) -> DataFrame:
    per_score = cases.groupBy(*keys, "score").agg(*_label_count_aggs())
    return per_score.withColumn("wins", F.col("positives") / 2 * F.col("negatives"))


def _auc_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    auc = F.try_divide("wins", F.col("positives").cast("double") * F.col("negatives"))
    return counts.select(
        *keys,
        F.col("positives").alias("n_pos"),
        F.col("negatives").alias("n_neg"),
        auc.alias("auc"),
    )


def roc_auc(
    cases: DataFrame, keys: Sequence[str], max_group_size: int | None = None
) -> DataFrame:
    """Compute exact ROC AUC per group as the fraction of concordant (positive, negative) pairs; ties count half.

    Pairs are counted with running sums rather than materialized. AUC is null if a group lacks either class.
    Pass ``max_group_size``, an upper bound on rows per group, to skip range partitioning when groups are small.
    """
    if max_group_size is not None and max_group_size <= UNSLICED_ROWS:
        return _auc_from_counts(
            _merge_concordant_counts(
                _count_tied_pairs(cases.repartition(*keys), keys), keys, F.desc("score")
            ),
            keys,
        )
    sliced = with_range_slices(_count_tied_pairs(cases, keys), keys, F.desc("score"))
    return _auc_from_counts(
        _merge_concordant_counts(
            _merge_concordant_counts(sliced, [*keys, "slice_no"], F.desc("score")),
            keys,
            F.col("slice_no"),
        ),
        keys,
    )


def sketched_roc_auc(
    scored: DataFrame, keys: Sequence[str], score: str, is_positive: Column
) -> DataFrame:
    """Estimate ROC AUC from a quantile sketch of each class's scores, without assuming a distribution.

    Only the sketches are shuffled, and AUC is computed from two fixed-size lists of quantiles.
    """
    quantile_levels = array_literal(
        [(i + 0.5) / SKETCH_POINTS for i in range(SKETCH_POINTS)], "array<double>"
    )

    def build_quantile_samples(label: bool) -> Column:
        quantiles = F.percentile_approx(
            F.when(is_positive == label, F.col(score)), quantile_levels, SKETCH_ACCURACY
        )
        quantiles_or_empty = F.coalesce(quantiles, array_literal([], "array<double>"))
        return F.transform(
            quantiles_or_empty,
            lambda value: F.struct(
                value.alias("score"), *_label_indicators(F.lit(label))
            ),
        )

    class_counts = F.struct(
        F.count_if(is_positive).alias("n_pos"), F.count_if(~is_positive).alias("n_neg")
    )
    quantile_samples = F.concat(
        build_quantile_samples(True), build_quantile_samples(False)
    )
    sketches = scored.groupBy(*keys).agg(
        class_counts.alias("sizes"), quantile_samples.alias("cases")
    )
    auc_estimates = roc_auc(
        sketches.select(*keys, "sizes", F.inline("cases")),
        [*keys, "sizes"],
        2 * SKETCH_POINTS,
    )
    return auc_estimates.select(*keys, "sizes.*", F.col("auc").alias("auc_estimate"))


def accuracy(
    predictions: DataFrame, keys: Sequence[Column | str], label_col: str = "true_class"
) -> DataFrame:
    """Compute the fraction of rows per group whose ``predicted_class`` matches the true class."""
    n_correct = F.count_if(F.col("predicted_class") == F.col(label_col))
    counts = predictions.groupBy(*keys).agg(
        F.count("*").alias("n"), n_correct.alias("n_correct")
    )
    return counts.withColumn("accuracy", F.try_divide("n_correct", "n"))


def confusion_matrix(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute a confusion matrix per group, including zero-count cells and row- and column-normalised values."""
    n_classes = len(CLASS_NAMES)

    def build_cell(actual: int, predicted: int) -> Column:
        n_rows = F.count_if(
            (F.col("true_class") == actual) & (F.col("predicted_class") == predicted)
        )
        return F.struct(
            F.lit(actual).alias("true_class"),
            F.lit(predicted).alias("predicted_class"),
            n_rows.alias("n"),
        )

    matrix = F.array(
        *(build_cell(*divmod(index, n_classes)) for index in range(n_classes**2))
    )
    cells = (
        predictions.groupBy(*keys)
        .agg(matrix.alias("grid"))
        .select(*keys, F.inline("grid"))
    )
    return cells.withColumns(
        {
            f"share_of_{axis}": F.try_divide(
                "n", F.sum("n").over(Window.partitionBy(*keys, f"{axis}_class"))
            )
            for axis in ("true", "predicted")
        }
    )


def classification_report(
    predictions: DataFrame, keys: Sequence[str], probs: Column
) -> DataFrame:
    """Compute support, precision, recall, F1 and average precision per group and class."""
    class_keys = [*keys, "class_index"]
    cases = build_one_vs_rest_samples(
        predictions, [*keys, "predicted_class"], probs, "true_class"
    )
    is_predicted = F.col("predicted_class") == F.col("class_index")
    n_true = F.sum("positives")
    n_predicted = F.count_if(is_predicted)
    n_correct = F.count_if(is_predicted & (F.col("positives") > 0))
    class_metrics = cases.groupBy(*class_keys).agg(
        n_true.alias("n_true"),
        F.try_divide(n_correct, n_predicted).alias("precision"),
        F.try_divide(n_correct, n_true).alias("recall"),
        F.try_divide(2 * n_correct, n_true + n_predicted).alias("f1"),
    )
    return class_metrics.join(average_precision(cases, class_keys), class_keys)
