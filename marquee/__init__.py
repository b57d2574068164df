"""marquee: DataFrame operators for turning ragged, dirty film-catalogue sources
into analysis-ready tables on Apache Spark.

Layout:

* ``marquee.functions`` - column expressions (variant handling, money, dates,
  durations, casts).
* ``marquee.sources`` - readers for JSON record arrays, dirty and typed CSV, and
  table sinks with load auditing.
* ``marquee.operators`` - generic DataFrame -> DataFrame operators: record
  filters and reshaping, row filters, column pruning and filling, joins,
  counting and profiling.
* ``marquee.plans`` - the film catalogue jobs composed from those operators.
* ``marquee.streaming`` - restartable incremental loads and streaming counts.
"""

__version__ = "0.1.0"
