"""Reports, approximate aggregates and models built on the sales and calendar data."""
