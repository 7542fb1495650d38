"""Named queries: the counting jobs and reports, each a function of (spark, data_dir)."""
