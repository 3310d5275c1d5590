"""Trailing time windows relative to a report time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerflow.functions.time import ts_lit, to_utc
from wagerflow.schemas import EVENT_DATE


def trailing(
    df: DataFrame,
    as_of: str | dt.datetime | None,
    interval: dt.timedelta,
    ts_col: str = "event_ts",
) -> DataFrame:
    """Rows with ``ts_col >= as_of - interval``.

    The lower bound is inclusive and there is no upper bound, so rows stamped
    after the report time (clock skew, late-arriving future bets) still count.
    The bound is a literal, so Parquet min/max statistics prune row groups; when
    the frame carries the ``event_date`` partition column, a date bound is added
    as well so whole day folders are skipped.
    """
    bound = to_utc(as_of) - interval
    cond = F.col(ts_col) >= ts_lit(bound)
    if ts_col == "event_ts" and EVENT_DATE in df.columns:
        cond = (F.col(EVENT_DATE) >= F.lit(bound.date())) & cond
    return df.where(cond)
