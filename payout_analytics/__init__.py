"""Contest and bounty payout analytics on Spark.

Raw contest and finding exports (every field a string) are cleaned into typed
tables, joined, dated and rolled up into leaderboards, per-contest results,
trends, participation statistics and dashboard views.  Every operator is a
``DataFrame -> DataFrame`` function built from native Spark expressions, so
Catalyst can prune columns, push filters into the Parquet scan and plan
partial aggregation before each shuffle.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
