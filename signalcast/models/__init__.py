"""Train, score and save boosted-tree classifiers on lagged hourly signals."""
