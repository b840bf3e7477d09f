"""Play-log analytics on Apache Spark.

Every analysis is a function from DataFrames to a DataFrame, built from Spark's
own expressions so that Catalyst can prune, push down and plan it. The
sub-packages are:

* ``sources``   - loading the play log, catalog and CSV exports; CSV sinks.
* ``functions`` - column expressions (label lists, time rules, CSV field parsing).
* ``operators`` - reusable relational building blocks (catalog lookup, ranking
  with ties, distributed row numbering, tiered fallbacks).
* ``plans``     - the analyses themselves, plus ``plans.jobs`` which runs each one
  over a folder of tables.
* ``streaming`` - Structured Streaming versions of ingest and live reports.
"""

