"""Report slices: an inclusive day range, an optional state and an optional document type."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DateLike = dt.date | str | None


def _as_date(value: DateLike) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


@dataclass(frozen=True)
class Slice:
    """Which documents a report looks at.

    ``start`` and ``end`` are inclusive days; with both absent the slice covers all
    history and reports may answer from all-time snapshots. ``state`` selects a
    document (or licence) state, ``'--'`` being the unknown state; ``doc_type`` a
    document type. Absent parts filter nothing.
    """

    start: DateLike = None
    end: DateLike = None
    state: str | None = None
    doc_type: int | None = None

    def __post_init__(self):
        object.__setattr__(self, "start", _as_date(self.start))
        object.__setattr__(self, "end", _as_date(self.end))

    @property
    def all_time(self) -> bool:
        return self.start is None and self.end is None

    @classmethod
    def last_days(cls, as_of: DateLike, days: int = 30, **kw) -> "Slice":
        """From ``days`` days before ``as_of`` through ``as_of`` (so ``days + 1`` dates)."""
        end = _as_date(as_of)
        return cls(end - dt.timedelta(days=days), end, **kw)

    def start_month(self) -> str | None:
        return None if self.start is None else self.start.strftime("%Y-%m")

    def end_month(self) -> str | None:
        return None if self.end is None else self.end.strftime("%Y-%m")


def apply_slice(
    df: DataFrame,
    s: Slice,
    period: bool = True,
    state: bool = True,
    doc_type: bool = True,
    day_col: str = "day",
    state_col: str = "state",
    type_col: str = "doc_type_id",
) -> DataFrame:
    """Keep the rows of ``df`` inside the slice, adding only the predicates supplied.

    The flags say which parts of the slice a report honours; literal predicates
    let Catalyst push them into the Parquet scan and prune partitions.
    """
    if period and s.start is not None:
        df = df.where(F.col(day_col) >= F.lit(s.start))
    if period and s.end is not None:
        df = df.where(F.col(day_col) <= F.lit(s.end))
    if state and s.state is not None:
        df = df.where(F.col(state_col) == F.lit(s.state))
    if doc_type and s.doc_type is not None:
        df = df.where(F.col(type_col) == F.lit(int(s.doc_type)))
    return df


def apply_month_slice(
    df: DataFrame,
    s: Slice,
    state: bool = True,
    doc_type: bool = True,
    month_col: str = "month",
    state_col: str = "state",
    type_col: str = "doc_type_id",
) -> DataFrame:
    """Like :func:`apply_slice` for monthly rows: whole months from start's month to end's month."""
    if s.start is not None:
        df = df.where(F.col(month_col) >= F.lit(s.start_month()))
    if s.end is not None:
        df = df.where(F.col(month_col) <= F.lit(s.end_month()))
    return apply_slice(df, Slice(state=s.state, doc_type=s.doc_type), period=False,
                       state=state, doc_type=doc_type, state_col=state_col, type_col=type_col)


def clamp_k(k: float | int | None, default: int = 20, low: int = 1, high: int = 500) -> int:
    """A ranking size: truncated to an integer and clamped to ``[low, high]``."""
    if k is None:
        return default
    return max(low, min(high, int(k)))
