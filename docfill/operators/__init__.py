"""DataFrame operators the backfill jobs are built from."""

from docfill.operators.grouping import (
    conditional_count,
    count_rows,
    exclude_groups,
    first_per_key,
    latest_per_key,
)
from docfill.operators.joins import hot_keys, lookup_join
from docfill.operators.positions import key_page, page_slice, with_batches, with_global_position, with_pages
from docfill.operators.relational import (
    filter_equals,
    project_fields,
    reject_reason,
    require_key,
    split_rejects,
    with_constants,
)
from docfill.operators.upsert import classify_changes, combine_feeds, overlay, upsert_by_key

__all__ = [
    "classify_changes",
    "combine_feeds",
    "conditional_count",
    "count_rows",
    "exclude_groups",
    "filter_equals",
    "first_per_key",
    "hot_keys",
    "key_page",
    "latest_per_key",
    "lookup_join",
    "overlay",
    "page_slice",
    "project_fields",
    "reject_reason",
    "require_key",
    "split_rejects",
    "upsert_by_key",
    "with_batches",
    "with_constants",
    "with_global_position",
    "with_pages",
]
