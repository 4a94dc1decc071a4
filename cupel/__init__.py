"""Bronze, silver and gold analytics on Apache Spark."""

from cupel.session import build_session
from cupel.warehouse import Table, Warehouse

__all__ = ["Table", "Warehouse", "build_session"]
