"""tallyho: survey and institutional-research analytics on Apache Spark.

The package is organised by layer:

* ``tallyho.functions`` - Column expressions (parsing, formatting, option
  splitting) that stay inside Spark's code generation.
* ``tallyho.operators`` - DataFrame -> DataFrame building blocks: weighted
  frequencies, crosstab cell tables, significance tests, histograms,
  reshaping of spreadsheet grids, comment-coding log analysis.
* ``tallyho.sources`` - readers and writers for tables, comment lists,
  topic frames, delimited files and table snapshots.
* ``tallyho.plans`` - the named jobs a survey or admissions office runs,
  each a function of ``(spark, data_dir)`` returning a DataFrame.
* ``tallyho.streaming`` - Structured Streaming versions of the jobs that
  must keep up with an arriving feed.
"""

__version__ = "0.1.0"
