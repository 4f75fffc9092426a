"""lakesmith: a snapshot data lake on Spark.

Raw JSON snapshots land from an API, become trusted Parquet tables after
deduplication, data contracts and audited cleaning, and feed a star schema,
window features, KPIs, time series and column profiles.  Every step is a
function from DataFrame to DataFrame so that Catalyst plans the whole chain.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
