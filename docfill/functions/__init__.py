"""Scalar column functions: text rendering, strict time and amount parsing,
and JSON serialization of documents."""

from docfill.functions.convert import (
    as_text,
    epoch_millis,
    is_missing,
    json_body,
    json_object,
    strict_long,
    text_epoch_millis,
    wall_clock_millis,
)

__all__ = [
    "as_text",
    "epoch_millis",
    "is_missing",
    "json_body",
    "json_object",
    "strict_long",
    "text_epoch_millis",
    "wall_clock_millis",
]
