"""Spark pipelines for carpark availability, from feed responses to bronze snapshots and silver and gold tables."""

from lotlake.session import build_session, configure

__all__ = ["build_session", "configure"]
