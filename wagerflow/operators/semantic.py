"""Semantic layer over the landing table: named dimensions and measures.

A dimension is a column expression over one bet row; a measure is an aggregate
over a group of rows. ``explore`` combines any of them the way a BI explore
does: filter, group by the dimensions, aggregate the measures, then order and
limit. Every query is a plain ``groupBy``, which Spark runs as a partial
aggregate before the shuffle, so a hot game or account never lands whole on one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerflow.functions.time import TIMEFRAMES, utc_date, utc_minute

MEASURE_NAMES = ["bets_count", "total_stake", "total_payout", "avg_odds"]

STRING_DIMENSIONS = ["bet_id", "user_id", "game_id", "sport", "country", "channel", "status"]

TIMEFRAME_GRAINS = ["hour", "date", "week", "month"]


def measures() -> dict[str, Column]:
    """The four measures, keyed by name. Fresh expressions on each call."""
    return {
        # Row count: void bets and repeated loads count too.
        "bets_count": F.count(F.lit(1)),
        # Money stays decimal(38,9); a sum over no non-null value is null.
        "total_stake": F.sum("stake_amount"),
        "total_payout": F.sum("payout"),
        # Plain mean of the odds, not weighted by stake.
        "avg_odds": F.avg("odds"),
    }


def measure_columns(names: Sequence[str] = MEASURE_NAMES) -> list[Column]:
    all_measures = measures()
    unknown = [m for m in names if m not in all_measures]
    if unknown:
        raise ValueError(f"unknown measures {unknown}")
    return [all_measures[m].alias(m) for m in names]


def timeframe_dimensions() -> dict[str, Column]:
    return {f"event_ts_{name}": fn(F.col("event_ts")) for name, fn in TIMEFRAMES.items()}


def dimension(name: str) -> Column:
    """A named dimension: a stored text column or a timeframe of event_ts."""
    if name in STRING_DIMENSIONS:
        return F.col(name)
    if name == "minute":
        return utc_minute(F.col("event_ts"))
    if name == "event_date":
        return utc_date(F.col("event_ts"))
    frames = timeframe_dimensions()
    if name in frames:
        return frames[name]
    raise ValueError(f"unknown dimension {name!r}")


def timeframes(bets: DataFrame) -> DataFrame:
    """Event time as raw, time, hour, date, week and month, one row per bet."""
    return bets.select(
        "bet_id", *[expr.alias(name) for name, expr in timeframe_dimensions().items()]
    )


def explore(
    bets: DataFrame,
    dimensions: Sequence[str] = (),
    measure_names: Sequence[str] = MEASURE_NAMES,
    where: Column | str | None = None,
    order_by: Sequence[Column | str] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Any dimensions against any measures, with optional filter, order and limit.

    ``where`` is a Column or a SQL predicate over the landing columns, applied
    before grouping (so it reaches the scan). Null is a value of its own and
    text is compared exactly. With no dimensions the result is exactly one
    row, even over an empty input.
    """
    aggs = measure_columns(measure_names)
    if isinstance(where, str):
        where = F.expr(where)
    df = bets if where is None else bets.where(where)
    if dimensions:
        out = df.groupBy(*[dimension(d).alias(d) for d in dimensions]).agg(*aggs)
    else:
        out = df.agg(*aggs)
    if order_by:
        out = out.orderBy(*order_by)
    if limit is not None:
        out = out.limit(limit)
    return out


def whole_table_measures(bets: DataFrame) -> DataFrame:
    return explore(bets)


def scorecards(bets: DataFrame) -> DataFrame:
    """Total bets and total stake over the whole table: exactly one row."""
    m = measures()
    return bets.agg(m["bets_count"].alias("total_bets"), m["total_stake"].alias("total_stake"))


def minute_series(bets: DataFrame) -> DataFrame:
    """The four measures per UTC minute that holds at least one bet."""
    return explore(bets, ["minute"])


def game_country_table(bets: DataFrame) -> DataFrame:
    return explore(bets, ["game_id", "country"])


def measures_by_dimension(bets: DataFrame, dimension_name: str = "sport") -> DataFrame:
    """The four measures per stored value of one text dimension, as ``value``."""
    if dimension_name not in STRING_DIMENSIONS:
        raise ValueError(f"unknown dimension {dimension_name!r}")
    return bets.groupBy(F.col(dimension_name).alias("value")).agg(*measure_columns())


def measures_by_timeframe(bets: DataFrame, grain: str = "date") -> DataFrame:
    """The four measures per UTC hour, date, week (from Monday) or month."""
    if grain not in TIMEFRAME_GRAINS:
        raise ValueError(f"unknown grain {grain!r}")
    period = TIMEFRAMES[grain](F.col("event_ts"))
    return bets.groupBy(period.alias("period")).agg(*measure_columns())


def measures_by_user(bets: DataFrame) -> DataFrame:
    return explore(bets, ["user_id"])


def measures_by_game_day(bets: DataFrame) -> DataFrame:
    return explore(bets, ["game_id", "event_date"])
