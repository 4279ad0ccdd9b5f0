"""obsframe: Spark jobs for dated observations such as daily weather-station summaries.

Every analysis takes and returns lazy DataFrames built from Spark's own
functions. Modules:

* ``obsframe.functions`` - column expressions: reading padded text as numbers,
  validating dates, no-reading codes, the descriptive statistics.
* ``obsframe.sources`` - tables, directory listings, downloaded CSV files,
  year-partitioned storage.
* ``obsframe.operators`` - selections (date intervals), summaries,
  distributions, least-squares fits, data-quality jobs, download bookkeeping.
* ``obsframe.streaming`` - the same jobs over arriving readings.
* ``obsframe.plans`` - ready-made jobs that bind the operators to the
  tables of an archive folder.
"""

__version__ = "0.1.0"
