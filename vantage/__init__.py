"""vantage: batch and streaming data jobs on Spark.

The library covers four kinds of work, all written as DataFrame
transformations that Spark plans and distributes:

* source -> transform -> sink pipelines over CSV, Parquet, JDBC and catalog tables;
* feature preparation: bucketing, bucket-mean smoothing and min-max scaling;
* valuation of data assets from daily statistics and a parameter table;
* order and visit KPIs over put logs of row-keyed (wide-column) cell tables,
  in batch and as Structured Streaming jobs.
"""

__version__ = "0.1.0"
