"""DataFrame-to-DataFrame operators: history, ingest, reports, quality and run-log."""
