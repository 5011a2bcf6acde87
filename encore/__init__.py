"""encore: a Spark-native star-schema loader for a music streaming app.

It turns two JSON-lines feeds -- a song catalogue and an app activity log --
into one fact table (``songplays``) and four dimensions (``users``, ``songs``,
``artists``, ``time``), with bulk and insert load modes, constraint checks,
data-quality audits, analytics, streaming loads and approximate summaries.

Sub-packages:

* ``encore.functions`` -- column expressions (time conversion, casts, nulls).
* ``encore.sources``   -- feed scans, table reads, TSV / JDBC sinks, warehouse.
* ``encore.operators`` -- generic keyed operators: dedup, lookup, ids, merge,
  checks, profiling, sketches, connected components.
* ``encore.plans``     -- the star-schema builders, audits, analytics and loads.
* ``encore.streaming`` -- Structured Streaming versions of the loads.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
