"""Named jobs over the study's tables.  Each takes ``(spark, data_dir)`` and
returns a DataFrame; reference SQL for checking sits beside the job."""
