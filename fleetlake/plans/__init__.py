"""Named jobs. Each takes ``(spark, folder)``, reads the stored tables of that folder and returns a
DataFrame. The folder holds one Parquet dataset per table (``event_lines``, ``company_lines``,
``batch_meta``, ``log_lines``, ``landing_files``, ``feed_configs``, ``budget_feeds``, ``output_lines``).
Generation jobs read the feed settings on the driver, one row a feed; the other tables stay on the
executors.
"""
