"""DataFrame operators: scorecard, cells, latest-per-key, keyed updates, words."""
