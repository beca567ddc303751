"""PySpark ingestion, maintenance, circulation and reporting jobs for lending libraries."""

from lendwright.session import build_session
from lendwright.sources.library import Library
from lendwright.sources.warehouse import Changes, Warehouse

__all__ = ["Changes", "Library", "Warehouse", "build_session"]
