"""Train/holdout split for model training and evaluation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

HOLDOUT_MODULUS = 5


def is_held_out(id_column: str) -> Column:
    """Return whether a row is in the holdout set. Splitting by id keeps the split deterministic across runs."""
    return col(id_column) % HOLDOUT_MODULUS == 0
