"""Row- and column-level security views over the landing table.

Both produce filtered views for reports; they do not restrict someone who can
read the underlying files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerflow.schemas import LANDING_COLUMNS, LANDING_SCHEMA


def row_policy(bets: DataFrame, grants: DataFrame, principal: str) -> DataFrame:
    """The bet rows whose country is granted to ``principal``, compared exactly.

    A semi join: repeated grants do not repeat rows, null countries never
    match, and a principal without grants sees nothing. The grants side is a
    handful of countries; Spark broadcasts it when its measured size is under
    the broadcast threshold and shuffles otherwise.
    """
    allowed = grants.where(
        (F.col("principal") == F.lit(principal)) & F.col("country").isNotNull()
    ).select("country")
    return bets.join(allowed, on="country", how="left_semi").select(*bets.columns)


def hidden_columns(tags: DataFrame, allowed: Iterable[str], table: str = "live_bets") -> DataFrame:
    """One row holding the array of landing columns tagged with a tag not in ``allowed``."""
    allowed = list(allowed)
    cond = (F.col("table_name") == F.lit(table)) & F.col("column_name").isin(LANDING_COLUMNS)
    if allowed:
        cond = cond & ~F.col("tag").isin(allowed)
    tagged = tags.where(cond)
    # At most one entry per landing column, so the array is bounded by 13.
    return tagged.agg(F.collect_set("column_name").alias("hidden"))


def column_policy(bets: DataFrame, tags: DataFrame, allowed: Iterable[str] = ()) -> DataFrame:
    """Null out landing columns whose policy tag the reader is not cleared for.

    The hidden set is a scalar subquery evaluated once; hidden columns keep
    their name and type and are null in every row.
    """
    hidden = hidden_columns(tags, allowed).scalar()
    types = {f.name: f.dataType for f in LANDING_SCHEMA.fields}
    return bets.select(
        *[
            F.when(F.array_contains(hidden, F.lit(c)), F.lit(None).cast(types[c]))
            .otherwise(F.col(c))
            .alias(c)
            for c in LANDING_COLUMNS
        ]
    )


def access_review(bets: DataFrame, grants: DataFrame) -> DataFrame:
    """What each principal sees under ``row_policy``, and its grants that match no bet.

    Bets are first summed per country and account, so each row that meets the
    grants stands for all bets of an account in a country.
    """
    pairs = grants.where("principal is not null").select("principal", "country").distinct()
    accounts = bets.where("country is not null").groupBy("country", "user_id").agg(F.count("*").alias("n"))
    seen = (
        pairs.join(accounts, "country")
        .groupBy("principal", "user_id")
        .agg(F.sum("n").alias("n"))
        .groupBy("principal")
        .agg(F.sum("n").alias("bets"), F.count("user_id").alias("accounts"))
    )
    used = pairs.join(accounts.select("country").distinct().withColumn("used", F.lit(True)), "country", "left")
    granted = used.groupBy("principal").agg(
        F.count("country").alias("countries"),
        F.array_sort(F.collect_list(F.when(F.col("used").isNull(), F.col("country")))).alias("unused_grants"),
    )
    none = F.lit(0).cast("long")
    return granted.join(seen, "principal", "left").select(
        "principal", "countries", F.coalesce("bets", none).alias("bets"), F.coalesce("accounts", none).alias("accounts"), "unused_grants"
    )
