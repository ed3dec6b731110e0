"""doseflow: Spark-native analytics for regional daily activity data.

The package turns the raw feeds of a vaccination campaign (site register,
per-day detail rows, office daily totals, residents, raw summary-feed text and
a log of keyed-table writes) into monthly averages, linear forecasts,
per-capita coverage, clusterings and row-keyed result tables.

Layout:

* ``sources``   -- declared schemas and readers (Parquet tables, delimited text, raw feed lines).
* ``functions`` -- column expressions (calendar, exact integer forecasts, labels, rendering).
* ``operators`` -- reusable DataFrame -> DataFrame operators that know nothing about vaccines.
* ``plans``     -- the analytic jobs, composed from operators, plus their (spark, data_dir) runners.
* ``sinks``     -- report, text and keyed-table writers.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
