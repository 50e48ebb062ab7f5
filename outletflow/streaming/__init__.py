"""Structured Streaming versions of the division summary, the dispatch
totals and the sales-line quarantine, and announcements about delivered goods,
for lines that arrive continuously.

Sources are folders that receive Parquet files of new lines; progress lives
in each query's checkpoint folder, so a restarted query continues where the
last committed micro-batch ended."""
