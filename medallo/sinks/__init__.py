"""Writers: immutable batches, append-only logs and atomically published tables."""
