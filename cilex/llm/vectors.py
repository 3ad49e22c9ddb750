"""Helpers for columns of embedding vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_usable(column: str) -> Column:
    """True for vectors that have a direction: not null, all components finite and not all zero."""
    finite = F.forall(column, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(column, lambda x: x != 0), F.lit(False))


def matrix(column: pd.Series, size: int | None = None) -> np.ndarray:
    """The vectors of a pandas column as rows of a matrix, in double precision."""
    if not len(column):
        return np.empty((0, size or 0))
    return np.stack(column.to_numpy()).astype(np.float64)
