"""Task table changes: creation, completion, rescheduling, deletion and their replay.

A batch of commands is applied as if one at a time in ``seq`` order, but with
aggregates instead of a sequential fold. This is exact because no command reads
a due date another command wrote: completion restarts from the command's own
day, rescheduling sets a given day and deletion is final. So a row matched by
any valid delete is gone, and otherwise its last valid command sets its due.

Commands are first reduced per task key (and per day for completions), so a
task or account that receives a flood of commands is collapsed by partial
aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rota.functions import dates as D
from rota.functions import text as X
from rota.operators.board import board_sql
from rota.operators.ordering import number_rows

ITEM_COLUMNS = ["id", "account_id", "description", "cooldown_days", "due"]
KEY = ["id", "account_id"]
OPS = ("complete", "reschedule", "delete")
DESCRIPTION_LIMIT = 255


def distinct_rows(items: DataFrame) -> DataFrame:
    """Distinct task rows, hash-partitioned on (id, account_id) for the joins that follow.

    Task ids are close to unique, so this key has no hot value.
    """
    return items.select(*ITEM_COLUMNS).repartition(*KEY).dropDuplicates()


def valid_commands(commands: DataFrame, ops=OPS) -> DataFrame:
    """Commands that can change a task: a known op, and a date for reschedules."""
    op = F.col("op")
    ok = op.isin(*ops) & ~((op == "reschedule") & F.col("due_date").isNull())
    return commands.filter(ok)


def daily_commands(commands: DataFrame, ops=OPS) -> DataFrame:
    """What the valid commands of each day ask of each task key, in one pass over the commands.

    Columns: id, account_id, ``_day``, ``_cseq`` (the last completion), ``_r``
    (seq and day of the last rescheduling) and ``_deleted``.
    """
    op = F.col("op")
    return valid_commands(commands, ops).groupBy(*KEY, F.to_date("ts").alias("_day")).agg(
        F.max(F.when(op == "complete", F.col("seq"))).alias("_cseq"),
        F.max(F.when(op == "reschedule", F.struct("seq", F.col("due_date").alias("day")))).alias("_r"),
        F.bool_or(op == "delete").alias("_deleted"))


def command_effects(rows: DataFrame, commands: DataFrame, ops=OPS) -> DataFrame:
    """Each distinct task row with its replay result: ``deleted`` and ``new_due``.

    ``new_due`` is null when no valid command changes the row; ``matched``
    tells whether any valid command names the row. Repeated
    deliveries do not matter: every aggregate here is idempotent.
    """
    joined = rows.join(daily_commands(commands, ops), KEY, "left")
    usable = F.col("_cseq").isNotNull() & D.in_date_range(F.col("_day"), F.col("cooldown_days"))
    per_row = joined.groupBy(*ITEM_COLUMNS).agg(
        F.max(F.when(usable, F.struct(F.col("_cseq").alias("seq"), F.col("_day").alias("day")))).alias("_c"),
        F.max("_r").alias("_r"),
        F.max("_deleted").alias("_deleted"),
    )
    c_seq, r_seq = F.col("_c.seq"), F.col("_r.seq")
    completion_wins = c_seq.isNotNull() & (r_seq.isNull() | (c_seq > r_seq))
    new_due = (F.when(completion_wins, D.add_days_checked(F.col("_c.day"), F.col("cooldown_days")))
               .when(r_seq.isNotNull(), F.col("_r.day")))
    matched = F.col("_c").isNotNull() | F.col("_r").isNotNull() | F.coalesce("_deleted", F.lit(False))
    return per_row.select(*ITEM_COLUMNS, F.coalesce(F.col("_deleted"), F.lit(False)).alias("deleted"),
                          new_due.alias("new_due"), matched.alias("matched"))


def apply_commands(items: DataFrame, commands: DataFrame, ops=OPS) -> DataFrame:
    """The task table after ``commands``: surviving distinct rows, due replaced where changed."""
    eff = command_effects(distinct_rows(items), commands, ops)
    return eff.filter(~F.col("deleted")).select(
        "id", "account_id", "description", "cooldown_days",
        F.coalesce(F.col("new_due"), F.col("due")).alias("due"))


def command_outcomes(items: DataFrame, commands: DataFrame, ops=OPS) -> DataFrame:
    """One outcome per distinct command seq: bad_op, bad_date, no_match, date_out_of_range or ok."""
    rows = distinct_rows(items)
    facts = rows.groupBy(*KEY).agg(F.min("cooldown_days").alias("_cd_lo"),
                                   F.max("cooldown_days").alias("_cd_hi"))
    first_delete = (commands.filter(F.col("op") == "delete").groupBy(*KEY)
                    .agg(F.min("seq").alias("_first_delete")))
    cmds = commands.dropDuplicates(["seq"])
    j = cmds.join(facts, KEY, "left").join(first_delete, KEY, "left")
    op = F.col("op")
    day = F.to_date("ts")
    out_of_range = (op == "complete") & ~(D.in_date_range(day, F.col("_cd_lo"))
                                          & D.in_date_range(day, F.col("_cd_hi")))
    no_match = F.col("_cd_lo").isNull() | (F.col("_first_delete") < F.col("seq"))
    outcome = (F.when(~op.isin(*ops) | op.isNull(), "bad_op")
               .when((op == "reschedule") & F.col("due_date").isNull(), "bad_date")
               .when(no_match, "no_match")
               .when(out_of_range, "date_out_of_range")
               .otherwise("ok"))
    return j.select("seq", "id", "account_id", "op", outcome.alias("outcome"))


def last_item_id(items: DataFrame, created: DataFrame, last_id: int | None = None) -> DataFrame:
    """One row (last_id): the highest id among stored and created tasks and ``last_id``, 0 for none."""
    return items.select("id").unionByName(created.select("id")).agg(
        F.greatest(F.max("id"), F.lit(last_id or 0)).alias("last_id"))


def creation_problem(day: Column, title: Column, cooldown: Column, known: Column) -> Column:
    """The first test that a create command fails, or null; ``known`` tells whether its account exists."""
    days = D.strict_int(cooldown)
    return (F.when(title.isNull() | cooldown.isNull(), "bad_form")
            .when(days.isNull(), "bad_cooldown")
            .when(~D.in_date_range(day, days), "date_out_of_range")
            .when(X.too_long(title, DESCRIPTION_LIMIT), "too_long")
            .when(~known, "unknown_account"))


def judged_creates(accounts: DataFrame, creates: DataFrame) -> DataFrame:
    """Create commands of distinct seqs with their ``outcome`` and the parsed cooldown ``_cd``."""
    known = accounts.select(F.col("id").alias("account_id")).distinct().withColumn("_known", F.lit(True))
    problem = creation_problem(F.to_date("ts"), F.col("title"), F.col("cooldown"), F.col("_known").isNotNull())
    return (creates.dropDuplicates(["seq"]).join(known, "account_id", "left")
            .withColumn("_cd", D.strict_int(F.col("cooldown"))).withColumn("outcome", F.coalesce(problem, F.lit("ok"))))


def create_items(items: DataFrame, accounts: DataFrame, creates: DataFrame,
                 last_id=None) -> DataFrame:
    """Validate create commands and give accepted ones new ids in ``seq`` order.

    Returns one row per distinct seq: ``seq, outcome, id, account_id,
    description, cooldown_days, due``. ``last_id`` defaults to the highest id in
    ``items``; a caller that runs repeatedly passes the last id it assigned, so
    ids are never reused even after the newest task is deleted.
    """
    judged, day = judged_creates(accounts, creates), F.to_date("ts")
    if last_id is None:
        last_id = F.coalesce(items.select(F.max("id")).scalar(), F.lit(0))
    accepted = number_rows(judged.filter(F.col("outcome") == "ok"), [F.col("seq")], "id", last_id)
    accepted = accepted.select(
        "seq", "outcome", "id", "account_id",
        X.fit(F.col("title"), DESCRIPTION_LIMIT).alias("description"),
        F.col("_cd").alias("cooldown_days"), D.add_days_checked(day, F.col("_cd")).alias("due"))
    rejected = judged.filter(F.col("outcome") != "ok").select(
        "seq", "outcome", F.lit(None).cast("long").alias("id"), "account_id",
        F.lit(None).cast("string").alias("description"), F.lit(None).cast("int").alias("cooldown_days"),
        F.lit(None).cast("date").alias("due"))
    return accepted.unionByName(rejected)


def created_rows(created: DataFrame) -> DataFrame:
    """The new task rows of a :func:`create_items` result."""
    return created.filter(F.col("outcome") == "ok").select(*ITEM_COLUMNS)


def command_activity(items: DataFrame, commands: DataFrame) -> DataFrame:
    """Per sending account: commands sent, how many completed, rescheduled or deleted a task, and rejects."""
    judged = command_outcomes(items, commands)
    ok = F.col("outcome") == "ok"
    return judged.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("commands"),
        F.count_if(ok & (F.col("op") == "complete")).alias("completed"),
        F.count_if(ok & (F.col("op") == "reschedule")).alias("rescheduled"),
        F.count_if(ok & (F.col("op") == "delete")).alias("deleted"),
        F.count_if(~ok).alias("rejected"))


def foreign_commands(items: DataFrame, commands: DataFrame) -> DataFrame:
    """Senders of commands naming tasks that exist but belong to another account."""
    owners = items.select("id", F.col("account_id").alias("owner")).distinct()
    pairs = items.select(*KEY).distinct()
    cmds = commands.select("seq", "ts", "id", "account_id").dropDuplicates(["seq"])
    foreign = (cmds.join(owners.select("id").distinct(), "id", "left_semi")
               .join(pairs, KEY, "left_anti"))
    per_sender = foreign.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("foreign_commands"), F.min("ts").alias("first_seen"))
    owner_counts = (foreign.select("account_id", "id").distinct().join(owners, "id")
                    .groupBy("account_id").agg(F.countDistinct("owner").alias("owners")))
    return per_sender.join(owner_counts, "account_id").select(
        "account_id", "foreign_commands", "owners", "first_seen")


_REPLAY_CTE = """
r AS (SELECT *, row_number() OVER () AS rk FROM (SELECT DISTINCT * FROM upkeep_items)),
v AS (SELECT DISTINCT * FROM item_commands
      WHERE op IN ({ops}) AND NOT (op = 'reschedule' AND due_date IS NULL)),
m AS (SELECT r.*, v.seq, v.op, v.ts, v.due_date AS new_date FROM r JOIN v USING (id, account_id)),
ok AS (SELECT * FROM m WHERE op <> 'complete' OR
         (date_diff('day', DATE '1970-01-01', CAST(ts AS DATE)) + cooldown_days
            BETWEEN -719162 AND 2932896)),
gone AS (SELECT DISTINCT rk FROM ok WHERE op = 'delete'),
last AS (SELECT rk, arg_max(CASE WHEN op = 'complete' THEN CAST(ts AS DATE) + cooldown_days
                                 ELSE new_date END, seq) AS nd
         FROM ok WHERE op <> 'delete' GROUP BY rk),
replayed AS (SELECT r.id, r.account_id, r.description, r.cooldown_days, coalesce(last.nd, r.due) AS due
             FROM r LEFT JOIN last USING (rk) WHERE rk NOT IN (SELECT rk FROM gone))"""


def replay_sql(ops: str = "'complete', 'reschedule', 'delete'") -> str:
    return "WITH " + _REPLAY_CTE.format(ops=ops).strip() + "\nSELECT * FROM replayed"


REPLAY_ITEM_COMMANDS_SQL = replay_sql()
COMPLETE_ITEMS_SQL = replay_sql("'complete'")
RESCHEDULE_ITEMS_SQL = replay_sql("'reschedule'")
DELETE_ITEMS_SQL = replay_sql("'delete'")

ITEM_COMMAND_OUTCOMES_SQL = """
WITH r AS (SELECT DISTINCT * FROM upkeep_items),
f AS (SELECT id, account_id, min(cooldown_days) AS lo, max(cooldown_days) AS hi FROM r GROUP BY ALL),
d AS (SELECT id, account_id, min(seq) AS fd FROM item_commands WHERE op = 'delete' GROUP BY ALL),
c AS (SELECT DISTINCT * FROM item_commands)
SELECT c.seq, c.id, c.account_id, c.op,
  CASE WHEN c.op IS NULL OR c.op NOT IN ('complete', 'reschedule', 'delete') THEN 'bad_op'
       WHEN c.op = 'reschedule' AND c.due_date IS NULL THEN 'bad_date'
       WHEN f.lo IS NULL OR d.fd < c.seq THEN 'no_match'
       WHEN c.op = 'complete' AND NOT (
            date_diff('day', DATE '1970-01-01', CAST(c.ts AS DATE)) + f.lo BETWEEN -719162 AND 2932896
        AND date_diff('day', DATE '1970-01-01', CAST(c.ts AS DATE)) + f.hi BETWEEN -719162 AND 2932896)
       THEN 'date_out_of_range'
       ELSE 'ok' END AS outcome
FROM c LEFT JOIN f USING (id, account_id) LEFT JOIN d USING (id, account_id)"""

CREATE_ITEMS_SQL = """
WITH c AS (SELECT DISTINCT * FROM item_creates),
p AS (SELECT *, CASE WHEN regexp_full_match(cooldown, '[+-]?[0-9]+')
                     THEN TRY_CAST(cooldown AS INTEGER) END AS cd FROM c),
j AS (SELECT p.*, CASE
        WHEN title IS NULL OR cooldown IS NULL THEN 'bad_form'
        WHEN cd IS NULL THEN 'bad_cooldown'
        WHEN NOT (date_diff('day', DATE '1970-01-01', CAST(ts AS DATE)) + cd BETWEEN -719162 AND 2932896)
          THEN 'date_out_of_range'
        WHEN length(title) > 255 AND length(rtrim(substr(title, 256), ' ')) > 0 THEN 'too_long'
        WHEN account_id NOT IN (SELECT id FROM accounts) THEN 'unknown_account'
        ELSE 'ok' END AS outcome FROM p)
SELECT seq, outcome,
  CASE WHEN outcome = 'ok' THEN (SELECT coalesce(max(id), 0) FROM upkeep_items)
       + row_number() OVER (PARTITION BY outcome = 'ok' ORDER BY seq) END AS id,
  account_id,
  CASE WHEN outcome = 'ok' THEN substr(title, 1, 255) END AS description,
  CASE WHEN outcome = 'ok' THEN cd END AS cooldown_days,
  CASE WHEN outcome = 'ok' THEN CAST(ts AS DATE) + cd END AS due
FROM j"""

FOREIGN_ITEM_COMMANDS_SQL = """
WITH c AS (SELECT DISTINCT seq, ts, id, account_id FROM item_commands),
f AS (SELECT * FROM c WHERE id IN (SELECT id FROM upkeep_items)
      AND NOT EXISTS (SELECT 1 FROM upkeep_items u WHERE u.id = c.id AND u.account_id = c.account_id))
SELECT f.account_id, count(DISTINCT f.seq) AS foreign_commands,
       count(DISTINCT u.account_id) AS owners, min(f.ts) AS first_seen
FROM f JOIN upkeep_items u ON u.id = f.id GROUP BY f.account_id"""


def _subquery(sql: str) -> str:
    return "(" + sql + ")"


def touched_boards_sql(today: str) -> str:
    """DuckDB SQL of the boards of accounts with at least one ok command, after the replay."""
    replayed = replay_sql()
    touched = ("SELECT DISTINCT account_id FROM " + _subquery(ITEM_COMMAND_OUTCOMES_SQL)
               + " WHERE outcome = 'ok'")
    source = f"(SELECT * FROM {_subquery(replayed)} WHERE account_id IN ({touched}))"
    return board_sql(source, today)


def end_of_day_sql(today: str) -> str:
    """DuckDB SQL of every board after the creations and the command replay."""
    created = ("SELECT id, account_id, description, cooldown_days, due FROM "
               + _subquery(CREATE_ITEMS_SQL) + " WHERE outcome = 'ok'")
    source = f"(SELECT * FROM {_subquery(replay_sql())} UNION ALL {created})"
    return board_sql(source, today)


TOUCHED_ACCOUNT_BOARDS_SQL = touched_boards_sql("2024-01-15")
END_OF_DAY_BOARD_SQL = end_of_day_sql("2024-02-01")

COMMAND_ACTIVITY_BY_ACCOUNT_SQL = f"""
SELECT account_id, count(*) AS commands,
       count(*) FILTER (WHERE outcome = 'ok' AND op = 'complete') AS completed,
       count(*) FILTER (WHERE outcome = 'ok' AND op = 'reschedule') AS rescheduled,
       count(*) FILTER (WHERE outcome = 'ok' AND op = 'delete') AS deleted,
       count(*) FILTER (WHERE outcome <> 'ok') AS rejected
FROM ({ITEM_COMMAND_OUTCOMES_SQL}) GROUP BY account_id"""
