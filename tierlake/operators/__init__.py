"""Generic DataFrame-to-DataFrame operators: cleaning, quality, dimensions,
merges, reconciliation, partitions and telemetry analytics."""
