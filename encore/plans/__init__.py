"""Runnable jobs. Each takes ``(spark, source_dir)``, reads the landed tables
under ``source_dir`` and returns a DataFrame; jobs that write do so into a new
warehouse under the session's shared folder and return what they wrote."""
