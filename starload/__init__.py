"""PySpark ETL, data quality checks and reports for a retail star-schema warehouse and its job metadata."""

from starload.session import build_session
from starload.sources.extracts import Extracts, Snapshot
from starload.sources.warehouse import Warehouse

__all__ = ["Extracts", "Snapshot", "Warehouse", "build_session"]
