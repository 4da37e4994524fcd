"""Top-k helpers with deterministic tie-breaks and share-of-maximum columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payout_analytics.functions import clip_share, share_denominator


def top_n(df: DataFrame, order: list[Column], n: int, rank_col: str | None = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans a ``TakeOrderedAndProject`` (per-partition
    top-k, then a merge of at most ``n`` rows per partition), so the rank
    window below runs over at most ``n`` rows.
    """
    kept = df.orderBy(*order).limit(n)
    if rank_col is None:
        return kept
    return kept.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(
    df: DataFrame, keys: list[str], order: list[Column], n: int | Column, rank_col: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of every group, ranked 1..n within the group.

    ``n`` may be a column (a per-group limit).  With a literal ``n`` Spark
    inserts a ``WindowGroupLimit`` that keeps only the top rows of each group
    before the shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    limit = F.lit(n) if isinstance(n, int) else n
    return df.withColumn(rank_col, F.row_number().over(window)).filter(F.col(rank_col) <= limit)


def with_share_of_max(
    df: DataFrame, value: str, out: str = "share_pct", keys: list[str] | None = None
) -> DataFrame:
    """Add ``value / max(value) × 100`` clipped to [0, 100], per group of ``keys``.

    The denominator is 1 when the maximum is null or not positive.  Without
    keys the maximum is a one-row aggregate broadcast to every task, so no
    single-partition window is needed over an unbounded table.
    """
    return with_shares_of_max(df, {value: out}, keys)


def with_shares_of_max(
    df: DataFrame, outputs: dict[str, str], keys: list[str] | None = None, keep: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Several share-of-maximum columns at once (``{value column: output column}``).

    All maxima come from one aggregate that is joined back, so a group of any
    size never has to meet in one task.  Keys must not be null.  ``keep``
    stores the maxima: once their size is known, ``df`` need not be shuffled
    to join a few of them.
    """
    maxima = df.groupBy(*keys or []).agg(*[F.max(v).alias(f"__max_{i}") for i, v in enumerate(outputs)])
    if keep:
        maxima = keep(maxima)
    joined = df.join(maxima, keys) if keys else df.crossJoin(F.broadcast(maxima))
    shared = joined.withColumns(
        {
            out: clip_share(F.col(v), share_denominator(F.col(f"__max_{i}")))
            for i, (v, out) in enumerate(outputs.items())
        }
    )
    return shared.drop(*[f"__max_{i}" for i in range(len(outputs))])
