"""Readers of the landing zone: file metadata, feed rows, CSV files and content fingerprints."""
