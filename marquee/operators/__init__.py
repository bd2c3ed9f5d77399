"""Reusable DataFrame operators: latest version per key, gap-free numbering, graph walks."""

from .latest import earliest_per_key, latest_per_key
from .numbering import dense_keys, number_within_groups

__all__ = ["dense_keys", "earliest_per_key", "latest_per_key", "number_within_groups"]
