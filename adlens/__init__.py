"""adlens: Spark-native analytics for advertising and search logs.

The package turns click, conversion, impression and auction records into
leakage-safe response statistics, behaviour-sequence and daily time-series
features, query-to-title match signals and sparse model inputs, and it trains,
evaluates and post-processes models on top of them.  Every operator is a
``DataFrame -> DataFrame`` transformation expressed with Spark SQL built-ins
so that Catalyst and adaptive execution decide the physical plan.

Layout:

* ``adlens.sources``   readers for the raw log formats and the writers of results
* ``adlens.functions`` column expressions (string, date, math, hashing, text match)
* ``adlens.operators`` reusable DataFrame operators (encodings, windows, rollups, ...)
* ``adlens.plans``     the named jobs over the advertising tables
* ``adlens.streaming`` incremental versions of the auction rollup
"""

__version__ = "0.1.0"
