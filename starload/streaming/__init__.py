"""Continuous loads with Structured Streaming.

The streams use no watermarks, so late data is never dropped and the stored result is independent of batch
boundaries and arrival order. Each function takes streaming DataFrames and returns the started query.
"""
