"""How participants stay: retention by first month, the active community day by day, and segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payout_analytics.operators import sql_fragments as sql

ACTIVE_DAYS = 90
SEGMENTS = 5
# A grouping is settled if at most this share of all participants is nearer to another group's centre.
UNSETTLED_SHARE = 0.01
SEGMENT_ATTEMPTS = 5


def _month_number(label: Column) -> Column:
    return F.substring(label, 1, 4).cast("int") * 12 + F.substring(label, 6, 2).cast("int")


def participant_retention(dated: DataFrame) -> DataFrame:
    """Participants by their first month, and how many of them are active in each later month.

    A participant has at most one entry per calendar month, so their months fit into one row.
    """
    months = dated.groupBy("handle_norm").agg(F.collect_set("month").alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = (_month_number(F.col("month")) - _month_number(F.col("cohort_month"))).cast("int")
    counted = active.groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("participants"))
    # One row per pair of months is left by now.
    size = F.max(F.when(F.col("months_since") == 0, F.col("participants"))).over(Window.partitionBy("cohort_month"))
    return counted.withColumn("cohort_size", size).withColumn("retention_pct", F.col("participants") / F.col("cohort_size") * 100.0)


def active_participants(explore: DataFrame, days: int = ACTIVE_DAYS) -> DataFrame:
    """For each day on which contests start: distinct participants in the ``days`` days that end with it.

    A participant stays active for ``days`` days from each start, or until the next one, which goes on from
    there.  So everyone adds one when an active time begins and takes one off when it
    ends, and running totals over the calendar give exact distinct counts without pairing days with rows.
    """
    starts = explore.select("handle_norm", F.to_date("contest_start").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("handle_norm").orderBy("day"))
    until = F.least(F.date_add("day", days), following)  # least() skips nulls
    change = lambda day, by: F.struct(F.col(day).alias("day"), F.lit(by).alias("change"))
    changes = starts.withColumn("until", until).select(F.explode(F.array(change("day", 1), change("until", -1))).alias("found"))
    per_day = changes.select("found.*").groupBy("day").agg(F.sum("change").alias("change"), F.max("change").alias("last"))
    running = F.sum("change").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))  # one row per calendar day
    return per_day.withColumn("participants", running).filter("last > 0").select("day", "participants")


COORDINATES = ["x", "y", "z"]


def segment_points(spans: DataFrame) -> DataFrame:
    """Each participant with three coordinates, each with mean 0 and deviation 1 over all (0 if it doesn't vary)."""
    rate = F.col("total_payout_usd") / F.col("active_months")
    rows = spans.select("handle_norm", "span_months", "active_months", rate.alias("usd_per_active_month"))
    raw = dict(zip(COORDINATES, (F.col("span_months"), F.col("active_months"), F.log1p(F.greatest("usd_per_active_month", F.lit(0.0)))), strict=True))
    raw = {name: column.cast("double") for name, column in raw.items()}
    spread = rows.agg(*(f(column).alias(f"{part}_{name}") for name, column in raw.items() for part, f in (("mean", F.mean), ("deviation", F.stddev_pop))))
    scaled = lambda name: F.when(F.col(f"deviation_{name}") > 0, (raw[name] - F.col(f"mean_{name}")) / F.col(f"deviation_{name}")).otherwise(0.0)
    return rows.crossJoin(F.broadcast(spread)).select(*rows.columns, *(scaled(name).alias(name) for name in COORDINATES))


def group_centres(grouped: DataFrame) -> dict[int, list[float]]:
    """The mean point of each ``segment``; there are at most as many as segments were asked for."""
    return {row[0]: list(row[1:]) for row in grouped.groupBy("segment").agg(*(F.avg(name) for name in COORDINATES)).collect()}


def unsettled_share(grouped: DataFrame, centres: dict[int, list[float]]) -> float:
    """The share of points that are nearer to another segment's centre than to their own's."""
    squares = lambda centre: sum(((F.col(name) - x) * (F.col(name) - x) for name, x in zip(COORDINATES, centre, strict=True)), F.lit(0.0))
    distances = F.create_map(*(part for segment, centre in centres.items() for part in (F.lit(segment), squares(centre))))
    placed = grouped.select("segment", distances.alias("distances"))
    return placed.agg(F.avg((F.array_min(F.map_values("distances")) < F.element_at("distances", F.col("segment"))).cast("int"))).first()[0] or 0.0


def talent_segments(spans: DataFrame, k: int = SEGMENTS, seed: int = 1) -> DataFrame:
    """Participants in ``k`` groups by span, active months and income per active month, by distributed k-means.

    All participants take part.  A grouping with an empty group, or one that isn't settled, is
    dropped for one from another start.  Up to ``k`` different points are a group each.
    Groups are numbered by rising income.  The session needs a checkpoint folder.
    """
    points = segment_points(spans).checkpoint()
    different = points.select(*COORDINATES).distinct().limit(k + 1).collect()
    if len(different) <= k:
        same = lambda point: F.array(*COORDINATES) == F.array(*(F.lit(x) for x in point))
        number = F.coalesce(*(F.when(same(point), n) for n, point in enumerate(different)), F.lit(0))
        grouped = points.withColumn("segment", number)
        centres = group_centres(grouped)
    else:
        vectors = points.withColumn("features", array_to_vector(F.array(*COORDINATES)))
        for attempt in range(SEGMENT_ATTEMPTS):
            model = KMeans(k=k, seed=seed + attempt, maxIter=300, tol=1e-6, predictionCol="segment").fit(vectors)
            grouped = model.transform(vectors)
            centres = group_centres(grouped)
            if len(centres) == k and unsettled_share(grouped, centres) <= UNSETTLED_SHARE:
                break
        else:
            raise RuntimeError(f"no settled grouping from {SEGMENT_ATTEMPTS} starts")
    order = sorted(centres, key=lambda segment: (centres[segment][-1], centres[segment]))
    rank = F.coalesce(*(F.when(F.col("segment") == segment, n) for n, segment in enumerate(order, 1)), F.lit(1))
    return grouped.select("handle_norm", "span_months", "active_months", "usd_per_active_month", rank.alias("segment"))


# Expected results stated in DuckDB SQL over the raw export tables ------------

PARTICIPANT_RETENTION_SQL = sql.with_populations("""
, active AS (SELECT DISTINCT handle_norm, date_trunc('month', contest_start) AS month FROM dated)
, cohorts AS (SELECT handle_norm, min(month) AS cohort FROM active GROUP BY handle_norm)
, sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, cast(date_diff('month', cohort, month) AS integer) AS months_since,
       count(*) AS participants, cohort_size, count(*) / cohort_size * 100 AS retention_pct
FROM active JOIN cohorts USING (handle_norm) JOIN sizes USING (cohort) GROUP BY cohort, month, cohort_size
""")

ACTIVE_PARTICIPANTS_90D_SQL = sql.with_populations(f"""
, active AS (SELECT DISTINCT cast(contest_start AS date) AS day, handle_norm FROM explore)
SELECT d.day, count(DISTINCT a.handle_norm) AS participants
FROM (SELECT DISTINCT day FROM active) d JOIN active a ON a.day BETWEEN d.day - {ACTIVE_DAYS - 1} AND d.day GROUP BY d.day
""")
