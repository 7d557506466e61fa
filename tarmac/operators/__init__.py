"""Relational operators over DataFrames: reshaping, joins, aggregation,
ranking and data quality."""

from tarmac.operators.aggregates import group_count, group_mean, group_sum
from tarmac.operators.columns import (
    derive_columns,
    drop_columns,
    filter_contains,
    keep_columns,
    rename_columns,
    select_columns,
)
from tarmac.operators.joins import (
    broadcast_if_small,
    enrich,
    enrich_roles,
    join_audit,
    join_left_on,
    join_left_using,
    top_k_detail,
)
from tarmac.operators.quality import exact_dedup, first_failed_check, write_checked
from tarmac.operators.ranking import (
    global_row_number,
    rank_rows,
    sort_desc,
    top_k,
    top_k_per_group,
)

__all__ = [
    "broadcast_if_small",
    "derive_columns",
    "drop_columns",
    "enrich",
    "enrich_roles",
    "exact_dedup",
    "filter_contains",
    "first_failed_check",
    "global_row_number",
    "group_count",
    "group_mean",
    "group_sum",
    "join_audit",
    "join_left_on",
    "join_left_using",
    "keep_columns",
    "rank_rows",
    "rename_columns",
    "select_columns",
    "sort_desc",
    "top_k",
    "top_k_detail",
    "top_k_per_group",
    "write_checked",
]
