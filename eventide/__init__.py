"""eventide: product event analytics on Spark.

Reads a raw app and web event export (one nested row per event), payments and
ad spend, and computes daily activity, exact distinct-device feature funnels,
period KPIs, content style usage, web stream health and cohort payback.

Every operator is a function from DataFrames to a DataFrame built from native
Spark expressions, so Catalyst prunes columns, pushes filters into the Parquet
scan and plans the shuffles. Layout:

- ``eventide.schema``: declared schemas of the input tables.
- ``eventide.specs``: funnel steps and taxonomy rules,
  compiled into Column expressions.
- ``eventide.functions``: column helpers (event parameters, rounding, text).
- ``eventide.sources``: reading the event log, tier merge, loaders and stores.
- ``eventide.operators``: the report operators.
- ``eventide.plans``: refresh jobs that store report tables.
- ``eventide.streaming``: incremental refresh with Structured Streaming.
- ``eventide.jobs``: one entry point per report, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
