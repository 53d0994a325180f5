"""Spark jobs for repository-activity events and sensor readings.

The package turns nested event documents into keyed fact tables, builds daily
per-user and per-repository marts that can be rebuilt and republished one day
at a time, and cleans temperature readings to an exact percentile band before
ranking each year's extreme days. Everything is expressed with DataFrames so
Catalyst plans it; the only driver-side values are small lists of touched days
or hours.

Layout:

* ``functions``  column expressions (time text, ref cleaning, day-first dates)
* ``operators``  reusable DataFrame operators (dedup, unions, top-k, percentiles)
* ``sources``    readers, table writers, upsert and partition publishing
* ``plans``      the jobs themselves, each a function of ``(spark, tables_dir)``
* ``streaming``  incremental loads driven by Structured Streaming
* ``jobs``       discovery of every ``(spark, tables_dir)`` job, used by
  ``python -m eventide``
"""

__version__ = "0.1.0"
