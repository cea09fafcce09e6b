"""Batch jobs that load feeds into staging, load staging into the star schema, and maintain job metadata."""
