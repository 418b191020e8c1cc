"""Readers: log tables, landed datasets, SequenceFiles and Kafka."""
