"""clinspark: model-ready intensive-care tables built as Spark jobs.

The package turns raw hospital and intensive-care records into outcome labels,
standardized chart readings, daily feature panels, cleaned note text and cohort
code tables. Each job is a composition of DataFrame operators built on Spark's
own functions, so it scales with the cluster.

- ``clinspark.sources``: raw table scans, stored order, stage outputs.
- ``clinspark.functions``: column functions (values, labels, text).
- ``clinspark.operators``: table operators (dedup, pivot, fold, one-hot, upsert, ...).
- ``clinspark.plans``: the end-to-end jobs and reports.
- ``clinspark.streaming``: the same jobs fed by streams of arriving rows.
"""

__version__ = "0.1.0"
