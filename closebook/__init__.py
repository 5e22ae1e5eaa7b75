"""An end-of-day price warehouse on Spark that ingests vendor files and produces auditable bars and reports."""

from closebook.session import build_session
from closebook.sources.snapshot import Snapshot
from closebook.sources.warehouse import Warehouse

__all__ = ["Snapshot", "Warehouse", "build_session"]
