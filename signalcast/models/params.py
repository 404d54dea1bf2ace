"""Hyperparameters for the two gradient-boosted tree models."""

from __future__ import annotations

from dataclasses import dataclass

AUC, ERROR = "auc", "error"


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters.

    - ``metric``, ``patience``: stop early after ``patience`` rounds with no improvement in held-out AUC or error.
    - ``row_share``, ``feature_share``: the row and feature subsampling ratios for each round's trees.
    - ``min_gain``, ``l1``, ``l2``, ``min_leaf_weight``: the minimum loss reduction required to split, the
      regularization terms on leaf values, and the minimum sum of Hessians in a leaf.
    - ``scoring_rounds``: the maximum number of rounds used for scoring, even if more were trained and saved.
    """

    metric: str
    max_depth: int
    learning_rate: float
    max_rounds: int
    patience: int
    row_share: float = 0.25
    feature_share: float = 0.25
    min_gain: float = 10.0
    l1: float = 0.0
    l2: float = 15.0
    min_leaf_weight: float = 1.0
    max_bins: int = 32
    scoring_rounds: int = 50
    seed: int = 0

    def __post_init__(self) -> None:
        round_counts = (self.max_rounds, self.patience, self.scoring_rounds)
        rules = {
            f"metric is {AUC} or {ERROR}": self.metric in (AUC, ERROR),
            "max_depth is 1 to 12": 1 <= self.max_depth <= 12,
            "max_bins is 2 to 256": 2 <= self.max_bins <= 256,
            "shares lie in (0, 1]": 0 < self.row_share <= 1
            and 0 < self.feature_share <= 1,
            "round counts are positive": min(round_counts) > 0,
            "learning_rate lies in (0, 1]": 0 < self.learning_rate <= 1,
            "l2 and min_leaf_weight are positive": self.l2 > 0
            and self.min_leaf_weight > 0,
            "l1, min_gain and seed are not negative": min(
                self.l1, self.min_gain, self.seed
            )
            >= 0,
        }
        violations = [rule for rule, is_valid in rules.items() if not is_valid]
        if violations:
            raise ValueError(
                f"invalid model settings; expected that {' and that '.join(violations)}"
            )

    def improves(self, value: float | None, best: float | None) -> bool:
        """Return whether a held-out metric is strictly better than ``best``, or False if either is undefined."""
        if value is None or best is None:
            return False
        return value > best if self.metric == AUC else value < best


# Default hyperparameters for the event and movement models.
EVENT_PARAMS = BoostingParams(
    AUC, max_depth=5, learning_rate=0.05, max_rounds=500, patience=10
)
MOVEMENT_PARAMS = BoostingParams(
    ERROR, max_depth=8, learning_rate=0.01, max_rounds=2000, patience=20
)
