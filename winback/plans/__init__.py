"""Jobs: functions of ``(spark, source_dir)`` that read the shop's tables and run operators.

``source_dir`` holds the raw tables (``shop_events.parquet``,
``item_properties_a.parquet`` ...).  Jobs that store results write them
under a folder derived from ``source_dir`` inside the session's checkpoint
directory (see ``winback.sources.storage``).
"""
