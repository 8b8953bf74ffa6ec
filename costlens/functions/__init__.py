"""Column helpers: time windows, exact rounding, text extraction, tags and keys."""

from costlens.functions.columns import (
    day_start, exact_ratio, is_success, is_table_build, model_from_create,
    model_from_merge, since_day, surrogate_key, tag_fields, ts_lit, week_start,
)

__all__ = [
    "day_start", "exact_ratio", "is_success", "is_table_build", "model_from_create",
    "model_from_merge", "since_day", "surrogate_key", "tag_fields", "ts_lit", "week_start",
]
