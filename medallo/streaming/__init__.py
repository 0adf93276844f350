"""The strict sales path as a Structured Streaming query."""
