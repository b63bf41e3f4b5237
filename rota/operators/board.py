"""Due boards and the reports built on task due dates.

A board card is one distinct task row. Tasks due on or before the board's day
form the ``now`` list, the rest the ``backlog``; positions run from 1 within an
account's list by due day, then id, description (null first, byte order) and
cooldown. Labels are computed from the day, so they are never stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rota.functions import dates as D
from rota.operators.ordering import positions

BOARD_COLUMNS = ["account_id", "section", "position", "id", "description", "due",
                 "due_label", "cooldown_label", "can_complete"]



def card_order():
    return [F.col("due").asc(), F.col("id").asc(), F.col("description").asc_nulls_first(),
            F.col("cooldown_days").asc()]


def due_board(items: DataFrame, today) -> DataFrame:
    """Every account's board as of ``today``: one card per distinct task row."""
    cards = items.select("account_id", D.section(F.col("due"), today).alias("section"),
                         "id", "description", "due", "cooldown_days")
    ranked = positions(cards, ["account_id", "section"], "due", card_order()[1:], "position")
    return ranked.select(
        "account_id", "section", "position", "id", "description", "due",
        D.due_label(D.days_until(F.col("due"), today)).alias("due_label"),
        D.cooldown_label(F.col("cooldown_days")).alias("cooldown_label"),
        (F.col("section") == F.lit("now")).alias("can_complete"),
    )


def boards_for(items: DataFrame, accounts: DataFrame, today) -> DataFrame:
    """Boards of the accounts listed in ``accounts`` (a DataFrame with ``account_id``)."""
    wanted = accounts.select("account_id").distinct()
    return due_board(items.join(wanted, "account_id", "left_semi"), today)


def distinct_items(items: DataFrame) -> DataFrame:
    """Exact repeats collapse to one row (hashed on every column, so no hot key)."""
    return items.select("id", "account_id", "description", "cooldown_days", "due").dropDuplicates()


def due_counts(items: DataFrame, today) -> DataFrame:
    """Per owning account: due and backlog counts, worst overdue days, next due day."""
    t = D.lit_date(today)
    rows = distinct_items(items)
    now = F.col("due") <= t
    return rows.groupBy("account_id").agg(
        F.count_if(now).alias("now_count"),
        F.count_if(~now).alias("backlog_count"),
        F.max(F.when(now, F.datediff(t, F.col("due")))).cast("int").alias("most_overdue_days"),
        F.min(F.when(~now, F.col("due"))).alias("next_due"),
    )


def due_calendar(items: DataFrame, today, days: int = 30) -> DataFrame:
    """Tasks and accounts falling due on each of the ``days`` days after ``today``."""
    t = D.lit_date(today)
    window = items.filter((F.col("due") > t) & (F.col("due") <= F.date_add(t, days)))
    per_day = distinct_items(window).groupBy(F.col("due").alias("day")).agg(
        F.count(F.lit(1)).alias("tasks"), F.countDistinct("account_id").alias("accounts"))
    spine = (items.sparkSession.range(1, days + 1)
             .select(F.date_add(t, F.col("id").cast("int")).alias("day")))
    return (spine.join(per_day, "day", "left")
            .select("day", F.coalesce("tasks", F.lit(0)).alias("tasks"),
                    F.coalesce("accounts", F.lit(0)).alias("accounts")))


def most_overdue(items: DataFrame, today, limit: int = 100) -> DataFrame:
    """The ``limit`` most overdue distinct tasks, ranked. Exact repeats count once, and collapse before rows meet."""
    t = D.lit_date(today)
    order = [F.col("due").asc(), F.col("id").asc(), F.col("account_id").asc(),
             F.col("description").asc_nulls_first(), F.col("cooldown_days").asc()]
    top = distinct_items(items.filter(F.col("due") < t)).orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),  # at most ``limit`` rows
        "id", "account_id", "description", "due",
        F.datediff(t, F.col("due")).cast("int").alias("days_overdue"),
    )


def due_digest(items: DataFrame, today) -> DataFrame:
    """Per account with tasks due on ``today``: their ids and how many are overdue."""
    t = D.lit_date(today)
    rows = distinct_items(items.filter(F.col("due") <= t))
    out = rows.groupBy("account_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("due") == t, F.col("id")))).alias("due_today"),
        F.count_if(F.col("due") < t).alias("overdue_count"),
    )
    return out.filter(F.size("due_today") > 0)


def neglected(items: DataFrame, today) -> DataFrame:
    """Per account: tasks overdue by more than their own cooldown, and the worst one."""
    t = D.lit_date(today)
    late = F.datediff(t, F.col("due")).cast("long")
    cd = F.col("cooldown_days").cast("long")
    rows = distinct_items(items.filter(F.col("cooldown_days") > 0)).filter(late > cd)
    # late <= 3.7e6 days, so distinct ratios stay distinct as doubles
    worst = F.max(F.struct((late / cd).alias("ratio"), (-F.col("id")).alias("neg_id"),
                           F.col("id").alias("id"), F.floor(late / cd).cast("long").alias("cycles")))
    return (rows.groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("neglected"), worst.alias("w"))
            .select("account_id", "neglected", F.col("w.id").alias("worst_id"),
                    F.col("w.cycles").alias("worst_cycles")))


def overdue_quantiles(items: DataFrame, today, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of days overdue over distinct due tasks, and their count."""
    t = D.lit_date(today)
    rows = distinct_items(items.filter(F.col("due") <= t))
    days = F.datediff(t, F.col("due"))
    q = F.percentile_approx(days, [0.5, 0.9, 0.99], accuracy)
    return rows.agg(q.alias("q"), F.count(F.lit(1)).alias("n")).select(
        F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"), F.col("n"))


_LABEL_SQL = """CASE WHEN d = -1 THEN 'Due yesterday' WHEN d = 0 THEN 'Due today'
            WHEN d = 1 THEN 'Due tomorrow'
            WHEN d < -1 THEN 'Due ' || CAST(-d AS VARCHAR) || ' days ago'
            ELSE 'Due in ' || CAST(d AS VARCHAR) || ' days' END"""


def board_sql(source: str, today: str) -> str:
    """DuckDB SQL of the board over the view ``source``, used to test :func:`due_board`."""
    return f"""
WITH c AS (
  SELECT DISTINCT account_id,
         CASE WHEN due <= DATE '{today}' THEN 'now' ELSE 'backlog' END AS section,
         id, description, due, cooldown_days, CAST(due - DATE '{today}' AS BIGINT) AS d
  FROM {source})
SELECT account_id, section,
       CAST(row_number() OVER (PARTITION BY account_id, section
            ORDER BY due, id, description NULLS FIRST, cooldown_days) AS INTEGER) AS position,
       id, description, due, {_LABEL_SQL} AS due_label,
       'Cooldown: ' || CAST(cooldown_days AS VARCHAR) || ' days' AS cooldown_label,
       section = 'now' AS can_complete
FROM c"""


DUE_BOARD_SQL = board_sql("upkeep_items", "2024-01-15")

BOARD_FOR_LIVE_SESSIONS_SQL = board_sql(
    """(SELECT * FROM upkeep_items WHERE account_id IN (
         SELECT account_id FROM sessions
         WHERE TIMESTAMP '2024-01-15 08:00:00' < expires_at
           AND (created_at IS NULL OR created_at <= TIMESTAMP '2024-01-15 08:00:00')))""",
    "2024-01-15")

DUE_COUNTS_BY_ACCOUNT_SQL = """
WITH d AS (SELECT DISTINCT * FROM upkeep_items)
SELECT account_id,
       count(*) FILTER (WHERE due <= DATE '2024-01-15') AS now_count,
       count(*) FILTER (WHERE due > DATE '2024-01-15') AS backlog_count,
       CAST(max(DATE '2024-01-15' - due) FILTER (WHERE due <= DATE '2024-01-15') AS INTEGER)
         AS most_overdue_days,
       min(due) FILTER (WHERE due > DATE '2024-01-15') AS next_due
FROM d GROUP BY account_id"""

DUE_CALENDAR_SQL = """
WITH d AS (SELECT DISTINCT * FROM upkeep_items),
days AS (SELECT CAST(DATE '2024-01-15' + CAST(i AS INTEGER) AS DATE) AS day FROM range(1, 31) t(i))
SELECT days.day, count(d.id) AS tasks, count(DISTINCT d.account_id) AS accounts
FROM days LEFT JOIN d ON d.due = days.day GROUP BY days.day"""

MOST_OVERDUE_ITEMS_SQL = """
WITH d AS (SELECT DISTINCT * FROM upkeep_items WHERE due < DATE '2024-01-15')
SELECT CAST(rn AS INTEGER) AS rank, id, account_id, description, due,
       CAST(DATE '2024-01-15' - due AS INTEGER) AS days_overdue
FROM (SELECT *, row_number() OVER (ORDER BY due, id, account_id, description NULLS FIRST,
                                            cooldown_days) AS rn FROM d)
WHERE rn <= 100"""

DAILY_DUE_DIGEST_SQL = """
WITH d AS (SELECT DISTINCT * FROM upkeep_items)
SELECT account_id,
       list_sort(list(DISTINCT id) FILTER (WHERE due = DATE '2024-01-15')) AS due_today,
       count(*) FILTER (WHERE due < DATE '2024-01-15') AS overdue_count
FROM d GROUP BY account_id
HAVING count(*) FILTER (WHERE due = DATE '2024-01-15') > 0"""

NEGLECTED_TASKS_SQL = """
WITH d AS (SELECT DISTINCT * FROM upkeep_items WHERE cooldown_days > 0),
n AS (SELECT *, CAST(DATE '2024-01-15' - due AS BIGINT) AS late FROM d
      WHERE CAST(DATE '2024-01-15' - due AS BIGINT) > cooldown_days),
r AS (SELECT *, row_number() OVER (PARTITION BY account_id
        ORDER BY late * 1.0 / cooldown_days DESC, id) AS rn,
        count(*) OVER (PARTITION BY account_id) AS cnt FROM n)
SELECT account_id, cnt AS neglected, id AS worst_id, CAST(late // cooldown_days AS BIGINT) AS worst_cycles
FROM r WHERE rn = 1"""
