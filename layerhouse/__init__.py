"""layerhouse: CRM and ERP extracts to a checked star schema on Spark.

Subpackages:

* ``functions`` - Column expressions used by the cleaning rules.
* ``sources`` - declared schemas, extract readers, the delivered-file line
  parser and the layered table store.
* ``operators`` - reusable DataFrame operators (deduplication, histories,
  surrogate keys, joins on text keys, quality checks, ranks, graphs).
* ``plans`` - the table builds, loads, validation suites, reports,
  incremental loads, approximate aggregates and learned jobs.
* ``streaming`` - Structured Streaming jobs over arriving files.
"""
