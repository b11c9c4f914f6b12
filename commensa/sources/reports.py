"""Logging helpers for rows that a job rejected or skipped."""

import logging

from pyspark.sql import DataFrame

_MAX_EXAMPLES = 5


def log_rows(logger: logging.Logger, df: DataFrame, description: str) -> int:
    """Log a warning with the row count and a few examples if ``df`` is not empty. Return the row count."""
    n_rows, examples = describe_rows(df)
    if n_rows:
        logger.warning("%d %s: %s", n_rows, description, examples)
    return n_rows


def describe_rows(df: DataFrame, n_examples: int = _MAX_EXAMPLES) -> tuple[int, str]:
    """Return the row count and the first ``n_examples`` rows in sort order, formatted as text."""
    first_rows = df.orderBy(*df.columns).take(n_examples + 1)
    examples = ", ".join(" ".join(map(str, row)) for row in first_rows[:n_examples])
    return (
        (len(first_rows), examples)
        if len(first_rows) <= n_examples
        else (df.count(), f"{examples}, ...")
    )
