"""Operators: DataFrame-to-DataFrame transforms for series, risk, drift, models, retrieval and answers."""
