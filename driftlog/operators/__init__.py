"""DataFrame-to-DataFrame building blocks of the ingest and its reports."""
