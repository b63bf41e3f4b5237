"""The task table over time: past changes, past backlogs, coming workload, and what differs between two snapshots.

The store keeps only the current due day of a task. Its command feeds tell how
it came about.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rota.functions import dates as D
from rota.operators.items import CREATE_ITEMS_SQL, ITEM_COLUMNS, KEY, daily_commands, distinct_rows, judged_creates, valid_commands
from rota.operators.ordering import with_previous
from rota.session import checkpointed


def task_changes(items: DataFrame, commands: DataFrame) -> DataFrame:
    """Every change of a task's due day, with the due day before and after it.

    One row per distinct command and distinct task row that it changes, in
    ``seq`` order of the commands. A delete has no ``due_after`` and is a row's
    last change. ``days_late`` is how long after its due day a task was completed.
    """
    valid = valid_commands(commands).dropDuplicates(["seq"])
    deleted = valid.filter("op = 'delete'").groupBy(*KEY).agg(F.min("seq").alias("_gone"))
    done = F.col("op") == "complete"
    day = F.to_date("ts")
    changes = (distinct_rows(items).join(deleted, KEY, "left").join(valid, KEY)
               .filter((F.col("_gone").isNull() | (F.col("seq") <= F.col("_gone")))
                       & (~done | D.in_date_range(day, F.col("cooldown_days"))))
               .withColumn("due_after", F.when(done, D.add_days_checked(day, F.col("cooldown_days"))).otherwise(F.col("due_date"))))
    # A row's changes lie together, in seq order. So what a change finds is what the one before it left.
    chain = with_previous(changes, [*map(F.col, ITEM_COLUMNS), F.col("seq")], [*ITEM_COLUMNS, "due_after"], "_last")
    same = F.lit(True)
    for c in ITEM_COLUMNS:
        same = same & F.col("_last")[c].eqNullSafe(F.col(c))
    before = F.when(F.col("_last").isNotNull() & same, F.col("_last.due_after")).otherwise(F.col("due"))
    return chain.select("seq", "ts", "id", "account_id", "op", "description", "cooldown_days", before.alias("due_before"),
                        "due_after", F.when(done, F.datediff(day, before)).alias("days_late"))


def task_versions(items: DataFrame, accounts: DataFrame, creates: DataFrame, commands: DataFrame, first, last) -> DataFrame:
    """(account_id, due, start, stop): the days from ``start`` until before ``stop`` on which a task had a due day.

    Covers the days ``first`` to ``last`` as seen at the end of each. A command
    counts from the day of its ``ts`` on, however late it arrived; of those
    that count, the highest ``seq`` decides. Commands don't reach created tasks.
    """
    first, end = D.lit_date(first), F.date_add(D.lit_date(last), 1)
    rows = distinct_rows(items)
    effects = rows.join(daily_commands(commands), KEY)
    usable = F.col("_cseq").isNotNull() & D.in_date_range(F.col("_day"), F.col("cooldown_days"))
    done = F.when(usable, F.struct(F.col("_cseq").alias("seq"), D.add_days_checked(F.col("_day"), F.col("cooldown_days")).alias("day")))
    changes = effects.select(*ITEM_COLUMNS, F.greatest("_day", first).alias("start"), F.greatest(done, "_r").alias("change"),
                             "_deleted")
    known = rows.select(*ITEM_COLUMNS, first.alias("start"), F.lit(None).cast("struct<seq:bigint,day:date>").alias("change"),
                        F.lit(False).alias("_deleted"))
    days = known.unionByName(changes).groupBy(*ITEM_COLUMNS, "start").agg(
        F.max("change").alias("change"), F.bool_or("_deleted").alias("_deleted"))
    # At most one row per task and day meets in these windows.
    by_day = Window.partitionBy(*ITEM_COLUMNS).orderBy("start")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    stored = days.withColumns({
        "stop": F.coalesce(F.lead("start").over(by_day), end), "change": F.max("change").over(so_far),
        "_deleted": F.bool_or("_deleted").over(so_far)}).filter(~F.col("_deleted")).select(
        "account_id", F.coalesce("change.day", "due").alias("due"), "start", "stop")
    day = F.to_date("ts")
    created = judged_creates(accounts, creates).filter("outcome = 'ok'").select(
        "account_id", D.add_days_checked(day, F.col("_cd")).alias("due"), F.greatest(day, first).alias("start"), end.alias("stop"))
    return stored.unionByName(created).withColumn("stop", F.least("stop", end)).filter("start < stop")


def _steps(spans: DataFrame, start, keys=()) -> DataFrame:
    """(keys, day, step): how many spans more (or fewer) there are from each day on; ``start`` is their first day."""
    span = spans.withColumn("_start", start).filter("_start < stop")
    edges = F.explode(F.array(F.struct(F.col("_start").alias("day"), F.lit(1).alias("step")),
                              F.struct(F.col("stop").alias("day"), F.lit(-1).alias("step"))))
    return span.select(*keys, edges.alias("e")).groupBy(*keys, "e.day").agg(F.sum("e.step").alias("step"))


def backlog(versions: DataFrame, first, last) -> DataFrame:
    """Per day from ``first`` to ``last``: tasks, how many are due or overdue, and accounts with an overdue one.

    ``versions`` comes from :func:`task_versions` for the same days. Each of
    them adds one where it starts and takes one off where it ends, so days are
    summed up from counts and no version is repeated for every day.
    """
    overdue_from = F.greatest("start", F.when(F.col("due") < D.lit_date(last), F.date_add("due", 1)).otherwise(F.col("stop")))
    late = checkpointed(_steps(versions, overdue_from, ["account_id"]))
    # An account is behind while it has any overdue task. It has one row per day at most.
    by_day = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    behind = late.withColumn("now", F.sum("step").over(by_day)).select("day", (
        (F.col("now") > 0).cast("int") - (F.col("now") - F.col("step") > 0).cast("int")).alias("step"))
    kinds = {"tasks": _steps(versions, F.col("start")), "due": _steps(versions, F.greatest("start", "due")),
             "overdue": late.select("day", "step"), "accounts_behind": behind}
    steps = None
    for name, rows in kinds.items():
        rows = rows.select("day", F.lit(name).alias("kind"), "step")
        steps = rows if steps is None else steps.unionByName(rows)
    first, last = D.lit_date(first), D.lit_date(last)
    # From here on there is one row per day of the period. Each counts for all later days.
    per_day = steps.filter(F.col("day") <= last).groupBy("day").agg(
        *(F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("step"))), F.lit(0)).alias(k) for k in kinds))
    quiet = versions.sparkSession.range(1).select(first.alias("day"), *(F.lit(0).cast("long").alias(k) for k in kinds))
    later = per_day.unionByName(quiet).select(F.explode(F.sequence("day", last)).alias("day"), *kinds)
    return later.groupBy("day").agg(*(F.sum(k).alias(k) for k in kinds))


def workload(items: DataFrame, first, days: int) -> DataFrame:
    """(account_id, day, tasks): tasks to complete on each of ``days`` days, if each is done on the day it is due.

    A completed task comes back after its cooldown, the next day at the
    earliest. Overdue tasks count on the first day, once. Tasks of an account
    with the same first day and cooldown are counted before they are spread over the days.
    """
    first = D.lit_date(first)
    last = F.date_add(first, days - 1)
    step = F.least(F.greatest("cooldown_days", F.lit(1)), F.lit(days))  # a longer one doesn't come back either
    classes = distinct_rows(items).filter(F.col("due") <= last).groupBy(
        "account_id", F.greatest("due", first).alias("start"), step.alias("step")).agg(F.count(F.lit(1)).alias("n"))
    turns = F.sequence(F.lit(0), F.datediff(last, F.col("start")), F.col("step"))
    return classes.select("account_id", "start", F.explode(turns).alias("after"), "n").groupBy(
        "account_id", F.date_add("start", F.col("after")).alias("day")).agg(F.sum("n").alias("tasks"))


def snapshot_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What differs between two task tables: id, change, fields, before and after.

    Distinct rows that are in both tables are left out. An id with one row left
    in each is ``changed``, and ``fields`` names the columns that differ.
    All other rows left are ``removed`` or ``added``. So the old rows without every ``before``,
    and with every ``after``, are the new rows.
    """
    values = [c for c in ITEM_COLUMNS if c != "id"]
    both = old.select(*ITEM_COLUMNS, F.lit(1).alias("_old")).unionByName(
        new.select(*ITEM_COLUMNS, F.lit(0).alias("_old")))
    left = checkpointed(both.groupBy(*ITEM_COLUMNS).agg(F.min("_old").alias("_low"), F.max("_old").alias("_old")).filter(
        "_low = _old").select("id", "_old", F.struct(*values).alias("row")))
    was, now = F.col("_old") == 1, F.col("_old") == 0
    pairs = left.groupBy("id").agg(
        F.count_if(was).alias("n_was"), F.count_if(now).alias("n_now"),
        F.min(F.when(was, F.col("row"))).alias("before"), F.min(F.when(now, F.col("row"))).alias("after")).filter(
        "n_was = 1 and n_now = 1")
    differs = [F.when(~F.col("before")[c].eqNullSafe(F.col("after")[c]), F.lit(c)) for c in values]
    changed = pairs.select("id", F.lit("changed").alias("change"), F.array_compact(F.array(*differs)).alias("fields"),
                           "before", "after")
    single = left.join(pairs.select("id"), "id", "left_anti").select(
        "id", F.when(was, "removed").otherwise("added").alias("change"), F.array().cast("array<string>").alias("fields"),
        F.when(was, F.col("row")).alias("before"), F.when(now, F.col("row")).alias("after"))
    return changed.unionByName(single)


TASK_CHANGE_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT * FROM upkeep_items),
v AS (SELECT DISTINCT * FROM item_commands
      WHERE op IN ('complete', 'reschedule', 'delete') AND NOT (op = 'reschedule' AND due_date IS NULL)),
d AS (SELECT id, account_id, min(seq) AS gone FROM v WHERE op = 'delete' GROUP BY ALL),
m AS (SELECT r.*, v.seq, v.ts, v.op, CASE v.op WHEN 'complete' THEN
               CASE WHEN date_diff('day', DATE '1970-01-01', CAST(v.ts AS DATE)) + cooldown_days
                         BETWEEN -719162 AND 2932896 THEN CAST(v.ts AS DATE) + cooldown_days END
             WHEN 'reschedule' THEN v.due_date END AS due_after
      FROM r JOIN v USING (id, account_id) LEFT JOIN d USING (id, account_id) WHERE d.gone IS NULL OR v.seq <= d.gone),
b AS (SELECT *, CASE WHEN row_number() OVER w = 1 THEN due ELSE lag(due_after) OVER w END AS due_before
      FROM m WHERE op = 'delete' OR due_after IS NOT NULL
      WINDOW w AS (PARTITION BY id, account_id, description, cooldown_days, due ORDER BY seq))
SELECT seq, ts, id, account_id, op, description, cooldown_days, due_before, due_after,
       CASE WHEN op = 'complete' THEN date_diff('day', due_before, CAST(ts AS DATE)) END AS days_late FROM b"""

WORKLOAD_FORECAST_SQL = """
WITH r AS (SELECT DISTINCT * FROM upkeep_items),
days AS (SELECT DATE '2024-01-15' + CAST(i AS INTEGER) AS day FROM range(90) t(i)),
f AS (SELECT *, greatest(due, DATE '2024-01-15') AS start, greatest(cooldown_days, 1) AS step FROM r)
SELECT account_id, day, count(*) AS tasks FROM f JOIN days ON day >= start AND date_diff('day', start, day) % step = 0
GROUP BY ALL"""

BACKLOG_BY_DAY_SQL = f"""
WITH days AS (SELECT DATE '2024-01-01' + CAST(i AS INTEGER) AS day FROM range(31) t(i)),
r AS (SELECT *, row_number() OVER () AS rk FROM (SELECT DISTINCT * FROM upkeep_items)),
v AS (SELECT DISTINCT * FROM item_commands
      WHERE op IN ('complete', 'reschedule', 'delete') AND NOT (op = 'reschedule' AND due_date IS NULL)),
m AS (SELECT rk, seq, op, CAST(ts AS DATE) AS since, CASE op WHEN 'complete' THEN
               CASE WHEN date_diff('day', DATE '1970-01-01', CAST(ts AS DATE)) + cooldown_days
                         BETWEEN -719162 AND 2932896 THEN CAST(ts AS DATE) + cooldown_days END
             WHEN 'reschedule' THEN due_date END AS new_due FROM r JOIN v USING (id, account_id)),
t AS (SELECT day, r.rk, r.account_id, coalesce((SELECT arg_max(new_due, seq) FROM m
               WHERE m.rk = r.rk AND since <= day AND new_due IS NOT NULL), r.due) AS due
      FROM days CROSS JOIN r
      WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.rk = r.rk AND op = 'delete' AND since <= day)
      UNION ALL
      SELECT day, -1, c.account_id, c.due FROM days JOIN (
        SELECT DISTINCT c.*, CAST(i.ts AS DATE) AS since FROM ({CREATE_ITEMS_SQL}) c JOIN item_creates i USING (seq)
        WHERE outcome = 'ok') c ON since <= day)
SELECT day, count(*) AS tasks, count(*) FILTER (WHERE due <= day) AS due, count(*) FILTER (WHERE due < day) AS overdue,
       count(DISTINCT account_id) FILTER (WHERE due < day) AS accounts_behind FROM t GROUP BY day"""
