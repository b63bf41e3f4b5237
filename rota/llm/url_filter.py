"""Block lists applied as they stood when a page was fetched.

A block list changes over time. Its dated changes become intervals in which a
domain is listed, and every capture is judged by the intervals that hold its
time of fetching. An entry covers its subdomains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rota.llm.columns import aside


def host(url: Column) -> Column:
    """The host of a URL in lower case, without user, port and final dot; null where there is none."""
    found = F.regexp_extract(F.lower(url), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^:/?#\s]+)", 1)
    found = F.regexp_replace(found, r"\.+$", "")
    return F.when(found != "", found)


def listed_intervals(changes: DataFrame) -> DataFrame:
    """(domain, category, since, until) from dated changes (domain, category, listed, at).

    ``listed`` is true where the domain enters the list and false where it
    leaves it. A change holds until the next one of the same domain and
    category; the last has no end (null). Of changes at one time, a removal
    counts last. Rows with a null domain or time are ignored.
    """
    changes = changes.filter("domain is not null and at is not null").select(
        F.regexp_replace(F.lower(F.trim("domain")), r"^\.+|\.+$", "").alias("domain"), "category",
        F.coalesce("listed", F.lit(False)).alias("listed"), "at").distinct()
    later = Window.partitionBy("domain", "category").orderBy("at", F.desc("listed"))
    return (changes.withColumn("until", F.lead("at").over(later))
            .filter("listed and (until is null or until > at)")
            .select("domain", "category", F.col("at").alias("since"), "until"))


def blocked_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``captures`` (url, fetched_at, any others) with ``blocked`` and ``blocked_by``.

    ``blocked_by`` lists the entries that held at fetching, as domain and
    category, in order. Captures without a host or time are not blocked. The
    list is looked up once per host, so a host with many pages costs no more,
    and each capture meets one row with the history of its host. Columns named
    blocked or blocked_by are replaced.
    """
    return aside(captures.drop("blocked", "blocked_by"), ("_host", "_entries"), lambda c: _judged(c, changes))


def _judged(captures: DataFrame, changes: DataFrame) -> DataFrame:
    captures = captures.withColumn("_host", host(F.col("url")))
    hosts = captures.select("_host").filter("_host is not null").distinct()
    labels = F.split("_host", r"\.")
    parents = hosts.select("_host", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("domain"))
    histories = parents.join(listed_intervals(changes), "domain").groupBy("_host").agg(
        F.sort_array(F.collect_list(F.struct("domain", "category", "since", "until"))).alias("_entries"))
    holds = F.filter("_entries", lambda e: (e["since"] <= F.col("fetched_at")) & (
        e["until"].isNull() | (F.col("fetched_at") < e["until"])))
    active = F.coalesce(F.transform(holds, lambda e: F.struct(e["domain"].alias("domain"), e["category"].alias("category"))),
                        F.array().cast("array<struct<domain:string,category:string>>"))
    return (captures.join(histories, "_host", "left").withColumn("blocked_by", active)
            .withColumn("blocked", F.size("blocked_by") > 0).drop("_host", "_entries"))
