"""Runnable jobs over a folder of log tables: the ingest, its recovery, and reports."""
