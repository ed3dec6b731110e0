"""Analytic jobs composed from operators, with (spark, data_dir) runners that read the tables."""
