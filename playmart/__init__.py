"""playmart: a music service's listening log turned into a star schema on Spark.

The package loads raw listening events and a song catalog into all-text staging
tables, derives a song-play fact table with user, song, artist and time
dimensions, stores them as sorted Parquet, and runs quality checks and listening
reports over them. Every job is a DataFrame plan: Catalyst chooses the physical
strategy, and Python code only declares what to compute.

Layout:

- ``functions``: column expressions (casts, keys, calendar parts).
- ``operators``: reusable relational building blocks (filters, the any-key join,
  group counts and top-k, quality checks, sketches, graph components).
- ``sources``: readers of the raw tables, JSON files and raw log lines, and the
  warehouse sinks (append, overwrite, sorted and partitioned writes).
- ``plans``: the star-schema transforms, the full load, reports and checks.
- ``streaming``: Structured Streaming versions of the loads and counters.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
