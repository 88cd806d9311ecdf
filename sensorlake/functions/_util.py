from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_nan(c) -> Column:
    """NaN becomes SQL NULL (NaN sorts above every number in Spark)."""
    c = as_col(c)
    return F.nanvl(c, F.lit(None).cast("double"))
