"""starlayer: raw marketplace exports to an analytics-ready star schema, on Spark.

The package is organised by role:

- ``functions``  Column -> Column expressions (tolerant parsing, text rules, calendar, money, geo).
- ``operators``  DataFrame -> DataFrame building blocks (cleaning, keys, joins, quantiles, upserts,
  quality checks, graph components).
- ``sources``    reading and writing tables: raw exports, lake layers, CSV, schema checks.
- ``plans``      the commerce model declared on top: silver cleaners, gold star schema, reports,
  models and layer jobs.
- ``streaming``  Structured Streaming versions of ingest, dedupe, upsert and alerting.

Every operator is lazy and built from Spark's own DataFrame operations, so Catalyst plans,
prunes and pushes down as usual; only the layer jobs write.
"""

__version__ = "0.1.0"
