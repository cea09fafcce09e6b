"""Fault injection for verifying that jobs can be restarted after a failure."""

from __future__ import annotations

from starload.errors import LoadError
from starload.sources.tables import Run, Table
from starload.sources.warehouse import Warehouse
from starload.specs import TableSpec


class InjectedFailure(LoadError):
    """Raised to simulate a job failure."""


class _FailingTable(Table):
    def commit(self, run: Run | None = None, **notes: str) -> None:
        raise InjectedFailure(f"stopped while writing {self.spec.name}")


class FailingWarehouse(Warehouse):
    """A warehouse that fails a job after the given table's files are written but before they are committed."""

    def __init__(self, warehouse: Warehouse, failing_spec: TableSpec) -> None:
        super().__init__(**vars(warehouse))
        self._stop_in = failing_spec

    def table(self, spec: TableSpec) -> Table:
        return self._open(_FailingTable if spec == self._stop_in else Table, spec)
