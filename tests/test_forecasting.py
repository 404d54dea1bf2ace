"""Tests for the model jobs on a small synthetic market with injected signals."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from signalcast.functions.classes import CLASS_NAMES
from signalcast.models.forecasters import PROBABILITY_COLUMNS
from signalcast.plans import refinement, training
from signalcast.sources.inputs import InputConfig, read_terms
from tests.building import utc_ts, collect_sorted, write_table
from tests.comparing import pairwise_auc
from tests.samples import (
    MARKET_EVENT_SETUP,
    MARKET_MOVEMENT_SETUP,
    make_bar_row,
    add_row_numbers,
    generate_synthetic_market,
)

N_TICKERS, N_TEST_HOURS = 3, 144


def assert_valid_forecasts(forecasts: pd.DataFrame, min_auc: float) -> None:
    probs = forecasts[PROBABILITY_COLUMNS].to_numpy()
    assert probs.min() >= 0
    np.testing.assert_allclose(probs.sum(axis=1), 1)
    np.testing.assert_array_equal(probs.argmax(axis=1), forecasts.predicted_class)
    for class_index in range(len(CLASS_NAMES)):
        assert (
            pairwise_auc(probs[:, class_index], forecasts.class_index == class_index)
            >= min_auc
        )


def get_modification_times(directory: Path) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in directory.rglob("*.parquet")}


def test_per_pair_models_produce_valid_forecasts(spark, market_dir, tmp_path):
    forecasts = training.train_pair_models(
        spark, InputConfig.under(market_dir), str(tmp_path), MARKET_MOVEMENT_SETUP
    ).toPandas()
    assert_valid_forecasts(forecasts[forecasts.split_name == "test"], 0.7)
    assert set(forecasts[forecasts.ticker == "FLATLY"].predicted_class) == {0}


def test_refinement_adds_missing_keyword_and_drops_uninformative_keyword(
    spark, market_dir, tmp_path
):
    log_df = refinement.refine_dictionary(
        spark, InputConfig.under(market_dir), str(tmp_path), MARKET_EVENT_SETUP
    )
    assert {("strike", "added"), ("storm", "kept"), ("absent", "dropped")} <= set(
        collect_sorted(log_df.where("step_no = 1 AND accepted"), "keyword", "action")
    )
    auc_before, auc_after = (
        auc
        for _, auc in collect_sorted(
            log_df.where("accepted").select("step_no", "validation_auc").distinct()
        )
    )
    assert auc_after > auc_before + 0.02
    refined_terms = collect_sorted(
        read_terms(spark, f"{tmp_path}/refined_terms"), "category", "term"
    )
    assert {("weather", "Storm"), ("discovered", "strike")} <= set(refined_terms) and (
        "unrest",
        "Absent",
    ) not in refined_terms
