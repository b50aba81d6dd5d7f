"""sortfloor: wafer-sort test analytics on Apache Spark.

Raw test-floor feeds (die results, parametric results, lot/wafer master,
equipment changes, review labels and operator dispositions) are ingested
with data-quality rules, cleaned, and turned into yield, bin-mix, drift,
throughput and cost tables, per-wafer spatial features, rule and learned
pattern classes, anomaly scores, a semantic layer of named measures and an
operations review queue.

Layout:
  sources/    feed schemas, expectation rules, file-stream ingest, writers
  functions/  column expressions shared by the jobs
  operators/  reusable DataFrame operators (top-n, latest-per-key, blobs,
              evaluation metrics, isolation forest, metric views)
  plans/      the jobs: silver, gold, geometry, features, models, patterns,
              questions, dispositions, publishing, the whole refresh
  streaming/  incremental daily KPIs and the disposition state stream
"""

__all__ = ["session"]
