"""DataFrame -> DataFrame operators: contracts, dedup, cleansing, quality, history, marts, audit."""
