"""Sinks: collection snapshots and bulk index requests."""

from docfill.sinks.bulk import (
    HttpTransport,
    bulk_lines,
    bulk_write,
    deliver,
    deliver_all,
    to_documents,
    write_bulk_files,
)
from docfill.sinks.outcomes import RecordedService, replay_delivery

__all__ = ["HttpTransport", "RecordedService", "bulk_lines", "bulk_write", "deliver", "deliver_all",
           "replay_delivery", "to_documents",
           "write_bulk_files"]
