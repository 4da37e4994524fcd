"""Share of a maximum, in percent, clipped to [0, 100]."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def share_denominator(maximum: Column) -> Column:
    """The maximum when it is positive; 1 when it is null, zero or negative."""
    return F.when(maximum > 0, maximum.cast("double")).otherwise(F.lit(1.0))


def clip_share(value: Column, denominator: Column) -> Column:
    """``value / denominator × 100`` clipped to [0, 100]; null stays null.

    ``least``/``greatest`` skip nulls, so the null guard keeps a missing value
    from turning into 100.
    """
    ratio = value.cast("double") / denominator * F.lit(100.0)
    return F.when(ratio.isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(100.0), ratio)))
