"""Named queries of (spark, folder) and whole batch jobs."""
