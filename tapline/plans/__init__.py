"""Named queries: functions of (spark, store_root) that read the stored
tables, run an operator and return its DataFrame."""
