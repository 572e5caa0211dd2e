"""A market data lake on Spark: candle ingestion, gold models, live signals, research scans and data quality checks."""

from chandlery.session import build_session
from chandlery.sources.history import Scope
from chandlery.sources.lake import Lake

__all__ = ["Lake", "Scope", "build_session"]
