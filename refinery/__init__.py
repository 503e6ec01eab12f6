"""Bronze → silver → gold refinement of market bars, clinical events and search documents on Spark.

Every job is a function from DataFrames (or table paths) to a DataFrame, so it composes with
``DataFrame.transform`` and runs unchanged on a laptop session or a large cluster.

Sub-packages:

* ``refinery.sources``   – readers and writers for the raw inputs and the layered tables.
* ``refinery.functions`` – column expressions (time conversion, bar arithmetic, masking, text, vectors).
* ``refinery.operators`` – reusable DataFrame operators (latest row per key, expectations, file audit,
  resampling, trailing statistics, sessionisation, top-k, upserts).
* ``refinery.plans``     – the market, clinical and search jobs built from the operators.
* ``refinery.streaming`` – Structured Streaming versions of the jobs that run on arrival.
"""

__version__ = "0.1.0"
