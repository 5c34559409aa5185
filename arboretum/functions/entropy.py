"""Entropy and gain expressions over class counts.

Entropies are base 2. With ``n`` rows and class counts ``n_c``, the entropy
times ``n`` is ``n log n - sum_c n_c log n_c``; working with that form lets a
split's weighted child entropy be summed from per-value partial terms.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def xlog2x(c: Column) -> Column:
    """x * log2(x), with 0 for x = 0."""
    x = c.cast("double")
    return F.when(x > 0, x * F.log2(x)).otherwise(F.lit(0.0))
