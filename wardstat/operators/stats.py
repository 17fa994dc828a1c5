"""Correlation and other statistics as aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(x: Column | str, y: Column | str, zero_fill: bool = False) -> Column:
    """Pearson correlation as an aggregate expression.

    With ``zero_fill`` a NULL counts as 0 on its side; otherwise only rows with both
    sides present count. NULL when fewer than two rows count or a side is constant.
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    if zero_fill:
        x, y = F.coalesce(x, F.lit(0)), F.coalesce(y, F.lit(0))
    else:
        both = x.isNotNull() & y.isNotNull()
        x, y = F.when(both, x), F.when(both, y)
    x, y = x.cast("double"), y.cast("double")
    n = F.count(x)
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(n >= 2, r)
