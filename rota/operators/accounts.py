"""Per-account summaries across the store and the request log, and data takeouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rota.functions import dates as D
from rota.operators.board import distinct_items
from rota.operators.sessions import live_at, resolve_identity


def account_summary(accounts: DataFrame, items: DataFrame, sessions: DataFrame,
                    logins: DataFrame, log: DataFrame, now, today) -> DataFrame:
    """tasks, due_now, live_sessions, has_login and requests for every account.

    Each part is an aggregate keyed by account, so the joins that combine
    them line up on one partitioning.
    """
    t_day, t_now = D.lit_date(today), D.lit_ts(now)
    ids = accounts.select(F.col("id").alias("account_id")).distinct()
    tasks = distinct_items(items).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("tasks"), F.count_if(F.col("due") <= t_day).alias("due_now"))
    live = (sessions.filter(live_at(t_now, F.col("created_at"), F.col("expires_at")))
            .groupBy("account_id").agg(F.count(F.lit(1)).alias("live_sessions")))
    has_login = logins.select("account_id").distinct().withColumn("has_login", F.lit(True))
    reqs = (resolve_identity(log, sessions).filter(F.col("authenticated"))
            .groupBy("account_id").agg(F.count(F.lit(1)).alias("requests")))
    j = (ids.join(tasks, "account_id", "left").join(live, "account_id", "left")
         .join(has_login, "account_id", "left").join(reqs, "account_id", "left"))
    zero = F.lit(0).cast("long")
    return j.select("account_id", F.coalesce("tasks", zero).alias("tasks"),
                    F.coalesce("due_now", zero).alias("due_now"),
                    F.coalesce("live_sessions", zero).alias("live_sessions"),
                    F.coalesce("has_login", F.lit(False)).alias("has_login"),
                    F.coalesce("requests", zero).alias("requests"))


def reminder_candidates(items: DataFrame, sessions: DataFrame, log: DataFrame, now, today,
                        quiet_days: int = 7) -> DataFrame:
    """Accounts with overdue tasks that have not been seen signed in for ``quiet_days``.

    ``last_seen`` is the latest signed-in request at or before ``now`` (null
    if none); an account qualifies when that is null or older than
    ``now - quiet_days``.
    """
    t_day, t_now = D.lit_date(today), D.lit_ts(now)
    overdue = (distinct_items(items.filter(F.col("due") < t_day)).groupBy("account_id")
               .agg(F.count(F.lit(1)).alias("overdue_tasks")))
    seen = (resolve_identity(log.filter(F.col("ts") <= t_now), sessions, keep=("ts",))
            .filter(F.col("authenticated")).groupBy("account_id").agg(F.max("ts").alias("last_seen")))
    cutoff = t_now - F.make_dt_interval(F.lit(quiet_days))
    return (overdue.join(seen, "account_id", "left")
            .filter(F.col("last_seen").isNull() | (F.col("last_seen") < cutoff))
            .select("account_id", "overdue_tasks", "last_seen"))


def account_documents(tables: dict[str, DataFrame]) -> DataFrame:
    """Everything the store holds about each account as one nested row, without hashes, tokens and keys.

    Rows of other owners are left out, and an account without rows of a kind
    has an empty array. Texts are as stored.
    """
    def of(table: str, name: str, value: Column) -> DataFrame:
        return tables[table].groupBy("account_id").agg(value.alias(name))

    def sorted_rows(*order: str) -> Column:
        return F.sort_array(F.collect_list(F.struct(*order)))  # nulls first

    parts = [
        of("email_password_logins", "emails", F.sort_array(F.collect_set("email"))),
        of("upkeep_items", "_tasks", F.sort_array(F.collect_set(F.struct("id", "due", "description", "cooldown_days")))),
        of("sessions", "sessions", sorted_rows("id", "created_at", "expires_at")),
        of("bootstrap_keys", "_keys", sorted_rows("consumed_at")),
    ]
    docs = tables["accounts"].groupBy(F.col("id").alias("account_id")).agg(F.max("created_at").alias("created_at"))
    for part in parts:
        docs = docs.join(part, "account_id", "left")
    tasks = F.transform("_tasks", lambda t: F.struct(t["id"].alias("id"), t["description"].alias("description"),
                                                     t["cooldown_days"].alias("cooldown_days"), t["due"].alias("due")))
    lists = {"emails": F.col("emails"), "tasks": tasks, "sessions": F.col("sessions"),
             "keys_used_at": F.transform("_keys", lambda k: k["consumed_at"])}
    return docs.select("account_id", "created_at", *(F.coalesce(c, F.array()).alias(name) for name, c in lists.items()))


def unreachable_accounts(tables: dict[str, DataFrame], now) -> DataFrame:
    """(account_id, has_key): accounts without a login or a session that lasts beyond ``now``.

    ``has_key`` tells whether a used one-time key refers to the account.
    """
    lasting = tables["sessions"].filter(F.col("expires_at") > D.lit_ts(now)).select("account_id")
    keys = tables["bootstrap_keys"].select("account_id", F.lit(True).alias("_key")).distinct()
    return (tables["accounts"].select(F.col("id").alias("account_id")).distinct()
            .join(tables["email_password_logins"].select("account_id").unionByName(lasting).distinct(), "account_id", "left_anti")
            .join(keys, "account_id", "left").select("account_id", F.col("_key").isNotNull().alias("has_key")))


def remove_unreachable(tables: dict[str, DataFrame], now):
    """Remove accounts that nobody can sign in to again, with their tasks and sessions.

    An account with a used one-time key stays, as the key's record needs it.
    Returns ``(new tables, removed)``; ``removed`` has account_id, the number of
    distinct tasks and sessions removed, and account_removed.
    """
    gone = unreachable_accounts(tables, now)
    removed = gone
    for table, name in (("upkeep_items", "tasks"), ("sessions", "sessions")):
        removed = removed.join(tables[table].distinct().groupBy("account_id").agg(F.count(F.lit(1)).alias(name)), "account_id", "left")
    new = dict(tables)
    for table in ("upkeep_items", "sessions"):
        new[table] = tables[table].join(gone, "account_id", "left_anti").select(tables[table].columns)
    new["accounts"] = tables["accounts"].join(gone.filter("not has_key").select(F.col("account_id").alias("id")), "id", "left_anti")
    return new, removed.fillna(0, ["tasks", "sessions"]).select(
        "account_id", "tasks", "sessions", (~F.col("has_key")).alias("account_removed"))


def retention(accounts: DataFrame, log: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per month of creation and week of the log: accounts, how many sent a signed-in request, and their share.

    Accounts of unknown creation are a cohort of their own, null. Weeks begin on Monday.
    """
    week = F.trunc(F.to_date("ts"), "week").alias("week")
    weeks = log.agg(F.collect_set(week)).scalar()  # as many as the log has weeks
    members = accounts.groupBy(F.col("id").alias("account_id")).agg(F.trunc(F.max("created_at").cast("date"), "month").alias("cohort"))
    sizes = members.groupBy("cohort").agg(F.count(F.lit(1)).alias("accounts")).withColumn("week", F.explode(weeks))
    seen = resolve_identity(log, sessions, keep=("ts",)).filter("authenticated").select("account_id", week).distinct()
    active = seen.join(members, "account_id").groupBy(F.col("cohort").alias("_cohort"), F.col("week").alias("_week")).agg(
        F.count(F.lit(1)).alias("active"))
    return sizes.join(active, F.col("cohort").eqNullSafe(F.col("_cohort")) & (F.col("week") == F.col("_week")), "left").select(
        "cohort", "week", "accounts", F.coalesce("active", F.lit(0)).alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("accounts")).alias("share"))


ACCOUNT_RETENTION_SQL = """
WITH a AS (SELECT id, date_trunc('month', max(created_at))::DATE AS cohort FROM accounts GROUP BY id),
r AS (SELECT DISTINCT seq, ts, session_token FROM request_log),
m AS (SELECT r.seq, r.ts, s.account_id, row_number() OVER (PARTITION BY r.seq ORDER BY s.id) AS rn
      FROM r JOIN sessions s ON s.session_token = r.session_token AND r.ts < s.expires_at
       AND (s.created_at IS NULL OR s.created_at <= r.ts)),
w AS (SELECT DISTINCT date_trunc('week', ts)::DATE AS week FROM r)
SELECT cohort, w.week, count(*) AS accounts, count(u.account_id) AS active, count(u.account_id) / count(*) AS share
FROM a CROSS JOIN w LEFT JOIN (SELECT DISTINCT account_id, date_trunc('week', ts)::DATE AS week FROM m WHERE rn = 1) u
  ON u.account_id = a.id AND u.week = w.week GROUP BY ALL"""

REMOVE_UNREACHABLE_ACCOUNTS_SQL = """
SELECT a.id AS account_id,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM upkeep_items) u WHERE u.account_id = a.id) AS tasks,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM sessions) s WHERE s.account_id = a.id) AS sessions,
  a.id NOT IN (SELECT account_id FROM bootstrap_keys) AS account_removed
FROM (SELECT DISTINCT id FROM accounts) a
WHERE a.id NOT IN (SELECT account_id FROM email_password_logins)
  AND a.id NOT IN (SELECT account_id FROM sessions WHERE expires_at > TIMESTAMP '2024-02-01 00:00:00')"""

REMINDER_CANDIDATES_SQL = """
WITH o AS (SELECT account_id, count(*) AS overdue_tasks FROM (SELECT DISTINCT * FROM upkeep_items)
           WHERE due < DATE '2024-01-15' GROUP BY 1),
r AS (SELECT DISTINCT seq, ts, session_token FROM request_log WHERE ts <= TIMESTAMP '2024-01-15 12:00:00'),
m AS (SELECT r.seq, r.ts, s.account_id, row_number() OVER (PARTITION BY r.seq ORDER BY s.id) AS rn
      FROM r JOIN sessions s ON s.session_token = r.session_token AND r.ts < s.expires_at
       AND (s.created_at IS NULL OR s.created_at <= r.ts)),
seen AS (SELECT account_id, max(ts) AS last_seen FROM m WHERE rn = 1 GROUP BY 1)
SELECT o.account_id, o.overdue_tasks, seen.last_seen FROM o LEFT JOIN seen USING (account_id)
WHERE seen.last_seen IS NULL OR seen.last_seen < TIMESTAMP '2024-01-15 12:00:00' - INTERVAL 7 DAY"""


ACCOUNT_SUMMARY_SQL = """
WITH a AS (SELECT DISTINCT id AS account_id FROM accounts),
t AS (SELECT account_id, count(*) AS tasks, count(*) FILTER (WHERE due <= DATE '2024-01-15') AS due_now
      FROM (SELECT DISTINCT * FROM upkeep_items) GROUP BY 1),
l AS (SELECT account_id, count(*) AS live_sessions FROM sessions
      WHERE TIMESTAMP '2024-01-15 12:00:00' < expires_at
        AND (created_at IS NULL OR created_at <= TIMESTAMP '2024-01-15 12:00:00') GROUP BY 1),
h AS (SELECT DISTINCT account_id FROM email_password_logins),
r AS (SELECT DISTINCT seq, ts, session_token FROM request_log),
m AS (SELECT r.seq, s.account_id, row_number() OVER (PARTITION BY r.seq ORDER BY s.id) AS rn
      FROM r JOIN sessions s ON s.session_token = r.session_token AND r.ts < s.expires_at
       AND (s.created_at IS NULL OR s.created_at <= r.ts)),
q AS (SELECT account_id, count(*) AS requests FROM m WHERE rn = 1 GROUP BY 1)
SELECT a.account_id, coalesce(t.tasks, 0) AS tasks, coalesce(t.due_now, 0) AS due_now,
       coalesce(l.live_sessions, 0) AS live_sessions, h.account_id IS NOT NULL AS has_login,
       coalesce(q.requests, 0) AS requests
FROM a LEFT JOIN t USING (account_id) LEFT JOIN l USING (account_id)
LEFT JOIN h USING (account_id) LEFT JOIN q USING (account_id)"""
