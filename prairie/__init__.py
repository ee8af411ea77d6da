"""prairie: storm-event and provider-claims analytics on Spark DataFrames.

Sub-packages:

* ``functions`` - Column expressions: lookup lists, field splitting, claim
  rules, provider classification.
* ``sources`` - readers for raw delimited text and Parquet tables, and sinks
  that write text, TSV and catalog tables.
* ``operators`` - DataFrame-to-DataFrame operators: filters, validation,
  joins, aggregates, rankings.
* ``plans`` - the analyses, composed from operators.
* ``jobs`` - the analyses run over a folder of Parquet tables, one function per
  named query.
* ``streaming`` - incremental versions for files that keep arriving.
"""

__version__ = "0.1.0"
