"""Writers: routed text, pair text, plain text, Avro, SequenceFile, rejects."""
