"""linefold: batch and streaming analytics over raw delimited text, on Spark.

The library turns raw line tables (one row per physical line of a source file)
into typed tables and answers questions about prose, retail sales, customer
orders and a transit timetable. Every operator is a function from DataFrame to
DataFrame built from Spark's own column expressions, so Catalyst can push
filters down, prune columns and plan partial aggregation.

Layout:

* ``functions``  column expressions (tokens, quote-aware splits, bands, labels)
* ``sources``    line-table readers, parsers with quarantine, text sinks
* ``operators``  words, sales, joins, transit, ranking, graph, sketches, learning
* ``plans``      whole queries over a folder of tables, and end-to-end jobs
* ``streaming``  incremental versions that survive a stop and restart
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
