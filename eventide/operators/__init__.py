"""Reusable DataFrame operators."""

from eventide.operators.dedup import latest_per_key
from eventide.operators.percentiles import percentile_disc
from eventide.operators.ranking import first_document, tag_first_k, top_k_per_group
from eventide.operators.sets import union_padded, union_tagged

__all__ = [
    "first_document",
    "latest_per_key",
    "percentile_disc",
    "tag_first_k",
    "top_k_per_group",
    "union_padded",
    "union_tagged",
]
