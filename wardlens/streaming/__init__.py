"""Incremental, exactly-once ingestion of delivery files with Structured Streaming."""

from wardlens.streaming.ingest import incremental_ingest, stream_year_totals

__all__ = ["incremental_ingest", "stream_year_totals"]
