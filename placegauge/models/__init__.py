"""Tree models that predict the score: time-series validation, tuning, training, evaluation and feature attribution."""
