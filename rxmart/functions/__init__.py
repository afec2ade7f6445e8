"""Shared column expressions and report slices."""

from rxmart.functions.labels import ALL_STATES, ALL_TYPES, UNKNOWN, UNKNOWN_STATE
from rxmart.functions.slices import Slice, apply_month_slice, apply_slice, clamp_k

__all__ = [
    "ALL_STATES",
    "ALL_TYPES",
    "UNKNOWN",
    "UNKNOWN_STATE",
    "Slice",
    "apply_month_slice",
    "apply_slice",
    "clamp_k",
]
