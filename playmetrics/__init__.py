"""playmetrics: daily music-listening metrics on Apache Spark.

Raw play rows, a listener dimension and a song catalog go in; validated,
enriched plays and six per-day genre KPIs (plays, unique listeners, total and
per-listener listening time, top genres, top songs) come out, stored as
Parquet and published as keyed serving items.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst plans, prunes and pushes down the work and
the jobs scale with the cluster.
"""

__version__ = "0.1.0"
