"""What searches over vector columns share: which vectors take part, and a column as one array."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """True for vectors with at least one component whose components are all finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector) > 0), F.lit(False))


def stacked(column: pd.Series, kind: type = np.float64) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(kind) if len(column) else np.zeros((0, 0), kind)
