"""granary: warehouse loading and retail/bank analytics as Spark DataFrame jobs.

Subpackages:

* ``functions``  column expressions shared by every job (hash keys, day parsing,
  exact decimal ratios, month labels);
* ``sources``    readers and writers: CSV extracts, JDBC sources, Parquet tables,
  month-partitioned fact tables;
* ``operators``  pure DataFrame -> DataFrame transformations (retail KPIs,
  quality checks, staging, Data Vault loaders, analyses);
* ``plans``      runnable jobs that read a folder of tables and return a result,
  including the ones that write (mart, partition reloads, vault runs);
* ``streaming``  Structured Streaming jobs over the same sources.
"""

__version__ = "0.1.0"
