"""Sessions: resolving request cookies, opening and closing sessions, session reports.

A session is live for a request at ``ts`` when ``ts < expires_at`` and it was
created at or before ``ts`` (or its creation time is unknown). Tokens are not
unique; when several live sessions hold a token, the lowest id wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rota.functions import dates as D
from rota.operators.ordering import number_rows, running_total

SESSION_COLUMNS = ["id", "account_id", "session_token", "created_at", "expires_at", "csrf_token"]
TOKEN_LIMIT = 44
CSRF_LIMIT = 24


def live_at(ts: Column, created_at: Column, expires_at: Column) -> Column:
    return (ts < expires_at) & (created_at.isNull() | (created_at <= ts))


def resolve_identity(requests: DataFrame, sessions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One identity per distinct request seq: ``seq, authenticated, session_id, account_id, csrf_token``.

    Requests without a cookie match no session. They join by their seq, so
    they do not pile onto one join partition; adaptive execution splits the
    partition of a client that sends many. The per-seq minimum is a plain
    aggregate. Columns named in ``keep`` (equal across copies of a seq) are
    carried through that aggregate.
    """
    extra = [c for c in keep if c not in ("seq",)]
    r = requests.select("seq", *dict.fromkeys(["ts", "session_token", *extra]))
    s = sessions.select(F.col("id").alias("_sid"), F.col("account_id").alias("_acct"),
                        F.col("session_token").alias("_tok"), F.col("created_at").alias("_created"),
                        F.col("expires_at").alias("_expires"), F.col("csrf_token").alias("_csrf"))
    live = live_at(F.col("ts"), F.col("_created"), F.col("_expires"))
    key = F.coalesce("session_token", F.col("seq").cast("string"))
    matched = (r.join(s, (key == F.col("_tok")) & F.col("session_token").isNotNull() & live, "left")
               .select("seq", *extra, F.when(F.col("_sid").isNotNull(),
                                             F.struct("_sid", "_acct", "_csrf")).alias("_m")))
    best = (matched.groupBy("seq")
            .agg(F.min("_m").alias("_m"), *[F.any_value(c).alias(c) for c in extra]))
    return best.select("seq", *extra, F.col("_m").isNotNull().alias("authenticated"),
                       F.col("_m._sid").alias("session_id"), F.col("_m._acct").alias("account_id"),
                       F.col("_m._csrf").alias("csrf_token"))


def close_sessions(sessions: DataFrame, logouts: DataFrame):
    """Remove each logout's resolved session.

    ``logouts`` has ``seq, ts, session_token``. All are resolved against the
    same input snapshot. Returns ``(remaining sessions, outcomes)`` with
    outcomes ``ok`` or ``unauthenticated`` per seq.
    """
    ident = resolve_identity(logouts, sessions)
    closed = ident.filter(F.col("authenticated")).select(F.col("session_id").alias("id")).distinct()
    remaining = sessions.join(closed, "id", "left_anti").select(*SESSION_COLUMNS)
    outcomes = ident.select("seq", F.when(F.col("authenticated"), "ok")
                            .otherwise("unauthenticated").alias("outcome"), "session_id", "account_id")
    return remaining, outcomes


def open_sessions(sessions: DataFrame, grants: DataFrame, last_id=None):
    """New one-day sessions for ``grants`` (``seq, ts, account_id, session_token, csrf_token``).

    Returns ``(new session rows with seq, outcomes)``. Tokens longer than the
    store's limits are ``too_long`` and open nothing; others are stored as
    supplied and get ids after ``last_id`` (default: the highest session id) in
    seq order.
    """
    bad = (F.length("session_token") > TOKEN_LIMIT) | (F.length("csrf_token") > CSRF_LIMIT)
    judged = grants.withColumn("outcome", F.when(bad, "too_long").otherwise("ok"))
    if last_id is None:
        last_id = F.coalesce(sessions.select(F.max("id")).scalar(), F.lit(0))
    opened = number_rows(judged.filter(F.col("outcome") == "ok"), [F.col("seq")], "id", last_id)
    rows = opened.select(
        "id", "seq", "account_id",
        "session_token", F.col("ts").alias("created_at"),
        D.plus_one_day(F.col("ts")).alias("expires_at"), "csrf_token")
    return rows, judged.select("seq", "outcome")


def live_counts(sessions: DataFrame, now) -> DataFrame:
    t = D.lit_ts(now)
    live = sessions.filter(live_at(t, F.col("created_at"), F.col("expires_at")))
    return live.groupBy("account_id").agg(F.count(F.lit(1)).alias("live_sessions"),
                                          F.max("expires_at").alias("latest_expiry"))


def shared_tokens(sessions: DataFrame) -> DataFrame:
    return (sessions.groupBy("session_token")
            .agg(F.count(F.lit(1)).alias("sessions"), F.countDistinct("account_id").alias("accounts"),
                 F.min("id").alias("winner_id"))
            .filter(F.col("sessions") > 1))


def expired(sessions: DataFrame, now) -> DataFrame:
    t = D.lit_ts(now)
    return sessions.filter(F.col("expires_at") <= t).select(
        "id", "account_id", "expires_at",
        F.timestamp_diff("DAY", F.col("expires_at"), t).cast("int").alias("age_days"))


def expiry_by_hour(sessions: DataFrame, requests: DataFrame) -> DataFrame:
    """Per day and hour: sessions that expire, how many were used, and how many were missed afterwards.

    A session is used if a request resolves to it, and ``cut_off`` if its token
    is sent by a guest at or after its expiry. ``mean_idle_hours`` is the time from the
    last use to the expiry. Requests are reduced to the last one of each session, and of
    each token without one, so a busy client is one row in the joins.
    """
    known = resolve_identity(requests, sessions, keep=("ts", "session_token"))
    last_use = known.filter("authenticated").groupBy(F.col("session_id").alias("id")).agg(F.max("ts").alias("_used"))
    last_try = known.filter(~F.col("authenticated") & F.col("session_token").isNotNull()).groupBy("session_token").agg(
        F.max("ts").alias("_tried"))
    idle = F.timestamp_diff("MICROSECOND", F.col("_used"), F.col("expires_at")) / 3_600_000_000
    return (sessions.select("id", "session_token", "expires_at").join(last_use, "id", "left").join(last_try, "session_token", "left")
            .groupBy(F.to_date("expires_at").alias("day"), F.hour("expires_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("expired"), F.count("_used").alias("used"),
                 F.count_if(F.col("_tried") >= F.col("expires_at")).alias("cut_off"), F.avg(idle).alias("mean_idle_hours")))


def _live_spans(sessions: DataFrame) -> DataFrame:
    """(account_id, at, step): one more live session from its creation on, one less from its expiry on."""
    always = F.lit("0001-01-01").cast("timestamp_ntz")  # an unknown creation is before every expiry
    span = sessions.select("account_id", F.coalesce("created_at", always).alias("start"), "expires_at").filter("start < expires_at")
    edges = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")),
                    F.struct(F.col("expires_at").alias("at"), F.lit(-1).alias("step")))
    return span.select("account_id", F.explode(edges).alias("e")).select("account_id", "e.at", "e.step")


def daily_peaks(sessions: DataFrame) -> DataFrame:
    """Per day on which a session opens or expires: the most sessions, and the most accounts, live at one instant.

    ``peak_at`` is the first instant of the day with that many sessions. The
    counts are running totals over all openings and expiries, sorted over many tasks.
    """
    midnights = sessions.select(F.explode(F.array("created_at", "expires_at")).alias("at")).dropna().select(
        F.to_date("at").cast("timestamp_ntz").alias("at")).distinct().withColumn("step", F.lit(0))

    def peaks(steps: DataFrame, count: str, first: str) -> DataFrame:
        instants = steps.select("at", "step").unionByName(midnights).groupBy("at").agg(F.sum("step").alias("step"))
        live = running_total(instants, [F.col("at")], "step", "live")
        best = F.min(F.struct((-F.col("live")).alias("less"), "at"))
        return live.groupBy(F.to_date("at").alias("day")).agg(best.alias("best")).select(
            "day", (-F.col("best.less")).alias(count), F.col("best.at").alias(first))

    spans = _live_spans(sessions)
    # Each account's steps add up to nothing, so the total over all accounts, one after the other, is the account's own.
    own = running_total(spans.groupBy("account_id", "at").agg(F.sum("step").alias("step")).filter("step <> 0"),
                        [F.col("account_id"), F.col("at")], "step", "live")
    here = (F.col("live") > 0).cast("int") - (F.col("live") - F.col("step") > 0).cast("int")
    days = midnights.select(F.to_date("at").alias("day"))
    return days.join(peaks(spans, "peak_sessions", "peak_at"), "day").join(
        peaks(own.select("at", here.alias("step")), "peak_accounts", "_at"), "day").drop("_at").select(
        "day", "peak_sessions", "peak_at", "peak_accounts")


SESSION_EXPIRY_REPORT_SQL = """
WITH r AS (SELECT DISTINCT seq, ts, session_token FROM request_log),
m AS (SELECT r.seq, r.ts, s.id, row_number() OVER (PARTITION BY r.seq ORDER BY s.id) AS rn
      FROM r JOIN sessions s ON s.session_token = r.session_token AND r.ts < s.expires_at
       AND (s.created_at IS NULL OR s.created_at <= r.ts)),
u AS (SELECT id, max(ts) AS used FROM m WHERE rn = 1 GROUP BY id),
g AS (SELECT session_token, max(ts) AS tried FROM r WHERE seq NOT IN (SELECT seq FROM m) GROUP BY 1)
SELECT CAST(expires_at AS DATE) AS day, hour(expires_at) AS hour, count(*) AS expired, count(used) AS used,
       count(*) FILTER (WHERE tried >= expires_at) AS cut_off,
       avg(date_diff('microsecond', used, expires_at) / 3600000000) AS mean_idle_hours
FROM sessions LEFT JOIN u USING (id) LEFT JOIN g USING (session_token) GROUP BY ALL"""

RESOLVE_REQUEST_IDENTITY_SQL = """
WITH r AS (SELECT DISTINCT seq, ts, session_token FROM request_log),
m AS (SELECT r.seq, s.id, s.account_id, s.csrf_token,
             row_number() OVER (PARTITION BY r.seq ORDER BY s.id) AS rn
      FROM r JOIN sessions s ON s.session_token = r.session_token AND r.ts < s.expires_at
       AND (s.created_at IS NULL OR s.created_at <= r.ts))
SELECT r.seq, m.id IS NOT NULL AS authenticated, m.id AS session_id, m.account_id, m.csrf_token
FROM r LEFT JOIN (SELECT * FROM m WHERE rn = 1) m USING (seq)"""

LIVE_SESSIONS_AT_SQL = """
SELECT account_id, count(*) AS live_sessions, max(expires_at) AS latest_expiry FROM sessions
WHERE TIMESTAMP '2024-01-15 12:00:00' < expires_at
  AND (created_at IS NULL OR created_at <= TIMESTAMP '2024-01-15 12:00:00')
GROUP BY account_id"""

DUPLICATE_SESSION_TOKENS_SQL = """
SELECT session_token, count(*) AS sessions, count(DISTINCT account_id) AS accounts, min(id) AS winner_id
FROM sessions GROUP BY session_token HAVING count(*) > 1"""

EXPIRED_SESSIONS_SQL = """
SELECT id, account_id, expires_at,
       CAST(date_diff('microsecond', expires_at, TIMESTAMP '2024-02-01 00:00:00') // 86400000000 AS INTEGER)
         AS age_days
FROM sessions WHERE expires_at <= TIMESTAMP '2024-02-01 00:00:00'"""

OPEN_LOGIN_SESSIONS_SQL = """
WITH e AS (SELECT email, min(account_id) AS account_id FROM email_password_logins GROUP BY 1),
ok AS (SELECT l.*, e.account_id FROM login_attempts l JOIN e USING (email)
       WHERE l.password_ok AND length(session_token) <= 44 AND length(csrf_token) <= 24)
SELECT (SELECT max(id) FROM sessions) + row_number() OVER (ORDER BY seq) AS id, seq, account_id,
       session_token, ts AS created_at, ts + INTERVAL 1 DAY AS expires_at, csrf_token FROM ok"""

CLOSE_SESSIONS_SQL = """
WITH lo AS (SELECT DISTINCT seq, ts, session_token FROM request_log
            WHERE method = 'POST' AND split_part(path, '?', 1) = '/core/auth/logout'),
m AS (SELECT lo.seq, s.id, row_number() OVER (PARTITION BY lo.seq ORDER BY s.id) AS rn
      FROM lo JOIN sessions s ON s.session_token = lo.session_token AND lo.ts < s.expires_at
       AND (s.created_at IS NULL OR s.created_at <= lo.ts))
SELECT * FROM sessions WHERE id NOT IN (SELECT id FROM m WHERE rn = 1)"""
