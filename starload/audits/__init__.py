"""Data quality checks for records that the loads would reject, drop or load incorrectly."""
