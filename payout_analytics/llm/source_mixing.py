"""Mix sources to target weights by Poisson replication.

Each source has a target share of the corpus, measured in characters of text.  The ratio of
that share to the source's own is the mean number of times that its documents should come.
Each document's number of copies is drawn from the Poisson distribution with that mean,
by inverting its distribution function at a uniform number that a hash of the document and
a seed gives.  So every run draws the same, no document needs to know of any other, and no
source has to be counted out exactly.  Copies then go to partitions, and to places in them,
by another hash, which shuffles the corpus globally.  That is the only time texts are shuffled:
rates are stored first, so that Spark knows how small they are when it joins them.

Means above ``PART_MEAN`` are the sum of several draws with smaller means, which has the same
distribution.  A null source is a source like any other.  A source without any text gets the
mean 1.  Sources without a target weight get the mean 0 and go.  All columns are kept, whatever
their names.  Repeated rows are drawn alike, since nothing tells them apart.  An empty table stays empty.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payout_analytics.llm.batches import stored

# Without target weights, a source's share is its own to this power, which lifts small sources.
TEMPERING = 0.7
SEED = 17
PART_MEAN = 16
# Ln of the factorials of 0 to 79: more than 79 copies at a mean of 16 are less likely than 1 in 2 to the 53.
_LN_FACTORIALS = [math.lgamma(n + 1) for n in range(80)]


def repetition_rates(documents: DataFrame, weights: DataFrame | None = None, epochs: float = 1.0, tempering: float = TEMPERING) -> DataFrame:
    """source and rate: how often a document of the source should come on average.

    ``weights`` has source and weight (0 or more, in any unit).  The mixed corpus has ``epochs``
    times the characters of the given one.
    """
    sizes = documents.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("double").alias("size"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("size", F.lit(tempering)))
    else:
        given = weights.groupBy(F.col("source").alias("named")).agg(F.sum("weight").cast("double").alias("weight"))
        weighed = sizes.join(given, F.col("source").eqNullSafe(F.col("named")), "left").select("source", "size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    totals = weighed.agg(F.sum("size").alias("all_size"), F.sum(F.when(F.col("size") > 0, F.col("weight"))).alias("all_weight"))
    share = F.col("weight") / F.nullif(F.col("all_weight"), F.lit(0.0))
    rate = F.when(F.col("size") > 0, F.coalesce(share * F.col("all_size") * epochs / F.col("size"), F.lit(0.0))).otherwise(1.0)
    return weighed.join(F.broadcast(totals)).select("source", rate.alias("rate"))  # totals are one row


def _distribution(mean: Column) -> Column:
    """The Poisson distribution function at 0, 1, 2 and so on."""
    ln_factorials = F.array(*(F.lit(x) for x in _LN_FACTORIALS))
    chance = lambda n: F.exp(n * F.ln(mean) - mean - F.element_at(ln_factorials, n + 1))
    up_to = lambda n: F.aggregate(F.sequence(F.lit(0), n), F.lit(0.0), lambda total, k: total + chance(k))
    return F.when(mean > 0, F.transform(F.sequence(F.lit(0), F.lit(len(_LN_FACTORIALS) - 1)), up_to)).otherwise(F.array(F.lit(1.0)))


def mix_sources(documents: DataFrame, rates: DataFrame, seed: int = SEED) -> DataFrame:
    """Each document as often as drawn, in random order; ``rates`` has source and rate."""
    parts = F.greatest(F.ceil(F.col("rate") / PART_MEAN), F.lit(1)).cast("int")
    drawn = stored(rates.select("source", "rate"), "source-rates").withColumn("parts", parts).select(F.col("source").alias("rated"), "parts", _distribution(F.col("rate") / parts).alias("distribution"))
    rows = documents.select(F.struct("*").alias("document"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"), F.col("source").alias("mixed"))
    uniform = lambda part: F.shiftrightunsigned(F.xxhash64("key", part), 11) / F.lit(float(1 << 53))
    draw = lambda part: F.size(F.filter("distribution", lambda reached: reached <= uniform(part)))
    copies = F.aggregate(F.sequence(F.lit(1), F.col("parts")), F.lit(0), lambda total, part: total + draw(part))
    counted = rows.join(drawn, F.col("mixed").eqNullSafe(F.col("rated"))).select("document", "key", copies.alias("copies"))
    each = counted.filter("copies > 0").select("document", "key", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    placed = each.select("document", F.xxhash64(F.lit(seed + 1), "key", "copy").alias("place"))
    return placed.repartition("place").sortWithinPartitions("place").select("document.*")
