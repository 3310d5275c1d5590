"""URL filter that judges each page by the block list as it stood when the page was fetched.

List changes are dated. They become intervals in which an entry is valid, and
every capture is joined with the entries for its host (or a parent domain) that
were valid at fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: str) -> Column:
    """Lower-case host of a URL without user, port and final dot; null if it has none."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.regexp_replace(host, r"\.+$", ""), F.lit(""))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Intervals (domain, category, valid_from, valid_to) from dated ``changes``.

    ``changes`` has domain, category, changed_at and listed (true: added, false:
    removed). ``valid_to`` is exclusive, and null while the entry is valid. Of
    changes at the same moment, an addition wins. Repeated additions change
    nothing. Rows with a null domain, category or time are left out.
    """
    at_once = (
        changes.where("domain is not null and category is not null and changed_at is not null")
        .groupBy(F.lower("domain").alias("domain"), "category", "changed_at")
        .agg(F.max(F.coalesce("listed", F.lit(False))).alias("listed"))
    )
    entry = Window.partitionBy("domain", "category").orderBy("changed_at")
    turned = at_once.withColumn("before", F.coalesce(F.lag("listed").over(entry), F.lit(False))).where("listed <> before")
    return (
        turned.withColumn("valid_to", F.lead("changed_at").over(entry))
        .where("listed")
        .select("domain", "category", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def listed_captures(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """``captures`` (url, fetched_at and any other columns) with ``listed_as``.

    That is the struct (domain, category, valid_from) of the entry with
    the longest matching domain that was valid at ``fetched_at``; the first
    category by name if there are several, null if there is none. Pages without
    a host or a time match nothing.

    Entries are first gathered per distinct host, so a host with very many
    pages costs one row there, and each capture meets one row.
    """
    with_host = captures.withColumn("_host", host_of("url"))
    parts = F.split("_host", r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), ".")
    )
    hosts = with_host.where("_host is not null").select("_host").distinct()
    entries = (
        hosts.select("_host", F.explode(parents).alias("domain"))
        .join(intervals, "domain")
        .groupBy("_host")
        .agg(
            F.collect_list(
                F.struct(
                    (-F.size(F.split("domain", r"\."))).alias("labels"), "category", "domain", "valid_from", "valid_to"
                )
            ).alias("_entries")
        )
    )
    valid = F.filter(
        "_entries",
        lambda e: (e.valid_from <= F.col("fetched_at")) & (e.valid_to.isNull() | (F.col("fetched_at") < e.valid_to)),
    )
    best = F.array_min(valid)
    listed = F.when(best.isNotNull(), F.struct(best.domain.alias("domain"), best.category.alias("category"), best.valid_from.alias("valid_from")))
    return with_host.join(entries, "_host", "left").withColumn("listed_as", listed).drop("_host", "_entries")
