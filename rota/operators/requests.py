"""Raw request log: routing, form decoding, identity checks and traffic reports.

A logged request is routed on its method and path (before any '?'), exactly
and case-sensitively. Path ids are percent-decoded and parsed strictly; form
bodies are split into decoded name/value pairs with JVM higher-order
functions, so no Python runs per row.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rota.functions import dates as D
from rota.functions import forms
from rota.functions import text as X
from rota.operators.ordering import _range_numbered
from rota.operators.sessions import resolve_identity

# (method, exact path, op) for fixed routes.
FIXED_ROUTES = (
    ("GET", "/core/upkeep", "view_board"),
    ("POST", "/core/upkeep", "create"),
    ("GET", "/core/account", "view_account"),
    ("POST", "/core/account/password", "add_login"),
    ("PUT", "/core/account/password", "change_password"),
    ("GET", "/core/auth/login", "login_form"),
    ("POST", "/core/auth/login", "login"),
    ("POST", "/core/auth/logout", "logout"),
    ("GET", "/core/auth/bootstrap", "bootstrap_form"),
    ("POST", "/core/auth/bootstrap", "bootstrap"),
    ("GET", "/", "root"),
    ("GET", "/static/style.css", "style"),
)
# (method, path pattern with one id segment, op).
ID_ROUTES = (
    ("POST", r"\A/core/upkeep/complete/([^/]+)\z", "complete"),
    ("PATCH", r"\A/core/upkeep/([^/]+)\z", "reschedule"),
    ("DELETE", r"\A/core/upkeep/([^/]+)\z", "delete"),
)
# Form fields each op requires, exactly once.
REQUIRED_FIELDS = {
    "create": ("title", "cooldown", "csrf_token"),
    "reschedule": ("due_date",),
    "add_login": ("email", "password", "csrf_token"),
    "change_password": ("current_password", "confirm_current_password", "new_password", "csrf_token"),
    "login": ("email", "password"),
    "bootstrap": ("bootstrap_secret",),
}
SESSION_OPS = ("view_board", "create", "complete", "reschedule", "delete", "view_account",
               "add_login", "change_password", "logout")
CSRF_OPS = ("create", "add_login", "change_password")

DECODED_COLUMNS = ["seq", "op", "item_id", "title", "cooldown", "due_date", "email",
                   "form_csrf_token", "problem"]


def route(method: Column, path: Column) -> tuple[Column, Column]:
    """(op, raw id segment) of a request; op is null for unrouted requests."""
    p = F.substring_index(path, "?", 1)
    op = None
    for m, exact, name in FIXED_ROUTES:
        cond = (method == m) & (p == exact)
        op = F.when(cond, name) if op is None else op.when(cond, name)
    segment = F.lit(None).cast("string")
    for m, pattern, name in ID_ROUTES:
        cond = (method == m) & p.rlike(pattern)
        op = op.when(cond, name)
    for m, pattern, name in reversed(ID_ROUTES):
        segment = F.when((method == m) & p.rlike(pattern), F.regexp_extract(p, pattern, 1)).otherwise(segment)
    return op, segment


def decode(log: DataFrame) -> DataFrame:
    """Typed commands of distinct-seq log rows, with ``problem`` not_found, bad_path or bad_form."""
    return decoded_rows(log.dropDuplicates(["seq"]))


def decoded_rows(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """:func:`decode` for each row as it comes, with the columns ``keep`` as they are.

    ``sent_csrf_token`` is the body's only csrf_token field, whatever the op and problem.
    """
    op, segment = route(F.col("method"), F.col("path"))
    staged = rows.select("seq", "ts", "session_token", *keep, op.alias("op"), segment.alias("_seg"),
                         forms.form_names(F.col("body")).alias("_names"),
                         forms.form_values(F.col("body")).alias("_values"))
    names, values = F.col("_names"), F.col("_values")
    staged = staged.withColumn("_due", D.lenient_date(forms.field_value(names, values, "due_date")))
    item_id = D.strict_int(X.percent_decode(F.col("_seg"), plus_is_space=False))
    has_id = F.col("op").isin("complete", "reschedule", "delete")
    checks = None
    for name, fields in REQUIRED_FIELDS.items():
        ok = F.lit(True)
        for f in fields:
            ok = ok & (forms.field_count(names, f) == 1)
        if name == "reschedule":
            ok = ok & F.col("_due").isNotNull()
        checks = F.when(F.col("op") == name, ok) if checks is None else checks.when(F.col("op") == name, ok)
    form_ok = checks.otherwise(F.lit(True))
    problem = (F.when(F.col("op").isNull(), "not_found")
               .when(has_id & item_id.isNull(), "bad_path")
               .when(~form_ok, "bad_form"))
    judged = staged.withColumn("problem", problem)
    clean = F.col("problem").isNull()

    def field(name: str, ops: tuple[str, ...]) -> Column:
        return F.when(clean & F.col("op").isin(*ops), forms.field_value(names, values, name))

    return judged.select(
        "seq", "ts", "session_token", *keep, "op",
        F.when(clean & has_id, item_id).alias("item_id"),
        field("title", ("create",)).alias("title"),
        field("cooldown", ("create",)).alias("cooldown"),
        F.when(clean & (F.col("op") == "reschedule"), F.col("_due")).alias("due_date"),
        field("email", ("add_login", "login")).alias("email"),
        field("csrf_token", CSRF_OPS).alias("form_csrf_token"),
        field("bootstrap_secret", ("bootstrap",)).alias("bootstrap_secret"),
        forms.field_value(names, values, "csrf_token").alias("sent_csrf_token"),
        "problem",
    )


def due_date_texts(log: DataFrame) -> DataFrame:
    """Reschedule requests whose body holds exactly one due_date: its text and lenient parse."""
    rows = log.dropDuplicates(["seq"])
    op, _ = route(F.col("method"), F.col("path"))
    staged = (rows.filter(op == "reschedule")
              .select("seq", forms.form_names(F.col("body")).alias("_names"),
                      forms.form_values(F.col("body")).alias("_values")))
    names, values = F.col("_names"), F.col("_values")
    staged = staged.select("seq", forms.field_value(names, values, "due_date").alias("text"),
                           (forms.field_count(names, "due_date") == 1).alias("_one"))
    return staged.filter("_one").select("seq", "text", D.lenient_date(F.col("text")).alias("due_date"))


def logout_requests(log: DataFrame) -> DataFrame:
    """Distinct-seq POST requests to the logout path (before any '?')."""
    path = F.substring_index(F.col("path"), "?", 1)
    return (log.filter((F.col("method") == "POST") & (path == "/core/auth/logout"))
            .dropDuplicates(["seq"]))


def refusal(guarded: tuple[str, ...] = CSRF_OPS) -> Column:
    """Why a decoded request with its identity never reaches a handler, or 'ok'.

    The ops ``guarded`` must send the session's CSRF token: exactly one, and the same byte for byte.
    """
    op, sent = F.col("op"), F.col("sent_csrf_token")
    return (F.when(op.isNull(), "not_found")
            .when(~F.col("authenticated") & op.isin(*SESSION_OPS), "unauthenticated")
            .when(F.col("problem") == "bad_path", "bad_path")
            .when((F.col("problem") == "bad_form") | (op.isin(*guarded) & sent.isNull()), "bad_form")
            .when(op.isin(*guarded) & ~sent.eqNullSafe(F.col("csrf_token")), "csrf_mismatch")
            .otherwise("ok"))


def authorize(log: DataFrame, sessions: DataFrame, guarded: tuple[str, ...] = CSRF_OPS) -> DataFrame:
    """Route, identity and pre-handler outcome of every distinct-seq request.

    Columns: ``seq, ts, op, authenticated, account_id, session_id, outcome``
    plus the decoded fields. The log is read and decoded once; repeated
    deliveries collapse where each request settles on one session.
    """
    decoded = decoded_rows(log)
    return resolve_identity(decoded, sessions, keep=tuple(decoded.columns)).withColumn("outcome", refusal(guarded))


def csrf_widening(requests: DataFrame, guarded: tuple[str, ...]) -> DataFrame:
    """Per day and op: requests accepted now, and how many of them a CSRF check of ``guarded`` would refuse.

    ``requests`` comes from :func:`authorize`. ``missing_token`` counts bodies
    without exactly one csrf_token, ``wrong_token`` those with another one than the session's.
    """
    sent = F.col("sent_csrf_token")
    accepted = requests.filter((F.col("outcome") == "ok") & F.col("op").isin(*guarded))
    return accepted.groupBy(F.to_date("ts").alias("day"), "op").agg(
        F.count(F.lit(1)).alias("accepted"), F.count_if(sent.isNull()).alias("missing_token"),
        F.count_if(sent != F.col("csrf_token")).alias("wrong_token"))


def traffic_by_day(authorized: DataFrame) -> DataFrame:
    return (authorized.groupBy(F.to_date("ts").alias("day"), "op", "outcome")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("authenticated")).alias("guests")))


def identities_with_time(log: DataFrame, sessions: DataFrame) -> DataFrame:
    """Identity of each distinct seq together with its ``ts`` and cookie token."""
    return resolve_identity(log, sessions, keep=("ts", "session_token"))


def top_tokens(log: DataFrame, sessions: DataFrame, limit: int = 20) -> DataFrame:
    ident = identities_with_time(log.filter(F.col("session_token").isNotNull()), sessions)
    counts = ident.groupBy("session_token").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("authenticated")).alias("guest_requests"))
    order = [F.col("requests").desc(), F.col("session_token").asc()]
    top = counts.orderBy(*order).limit(limit)
    # at most ``limit`` rows reach this window
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "session_token", "requests", "guest_requests")


def daily_active(log: DataFrame, sessions: DataFrame, approximate: bool = False,
                 rsd: float = 0.01) -> DataFrame:
    ident = identities_with_time(log, sessions)
    active = (F.approx_count_distinct("account_id", rsd).cast("double") if approximate
              else F.countDistinct("account_id"))
    return ident.groupBy(F.to_date("ts").alias("day")).agg(
        active.alias("active_accounts"), F.count(F.lit(1)).alias("requests"),
        F.count_if(~F.col("authenticated")).alias("guest_requests"))


def lateness(log: DataFrame, min_seconds: int = 60, partitions: int | None = None) -> DataFrame:
    """Requests whose ts is more than ``min_seconds`` behind the latest earlier-seq ts.

    The running maximum is computed without a single-task window: rows are
    range-partitioned by seq, each partition takes its own running maximum,
    and the maxima of all earlier partitions (one row per partition) are
    broadcast back.
    """
    rows = log.select("seq", "ts").dropDuplicates(["seq"])
    ranged = _range_numbered(rows, [F.col("seq")], partitions)
    w_local = Window.partitionBy("_rk_part").orderBy("_rk_local").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_prev_local", F.max("ts").over(w_local))
    part_max = ranged.groupBy("_rk_part").agg(F.max("ts").alias("_pmax"))
    w_parts = Window.orderBy("_rk_part").rowsBetween(Window.unboundedPreceding, -1)
    before = part_max.select("_rk_part", F.max("_pmax").over(w_parts).alias("_prev_parts"))
    j = local.join(F.broadcast(before), "_rk_part")
    prev = F.greatest(F.col("_prev_local"), F.col("_prev_parts"))
    lag = F.timestamp_diff("SECOND", F.col("ts"), prev)
    return (j.withColumn("lag_seconds", lag.cast("long"))
            .filter(F.col("lag_seconds") > min_seconds)
            .select("seq", "ts", "lag_seconds"))


def keyed_digest(value: Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of ``value`` as hex text: equal for equal values, and no use to anyone without the ``secret``."""
    key = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def shareable(log: DataFrame, secret: bytes) -> DataFrame:
    """A copy of the log without tokens, field values and free path text.

    ``client`` stands for the session token and links a session's requests.
    ``fields`` lists the names of the body's fields; names no form uses are 'other'.
    """
    known = sorted({field for fields in REQUIRED_FIELDS.values() for field in fields})
    rows = log.withColumns({
        "client": keyed_digest(F.col("session_token"), secret),
        "fields": F.transform(forms.sent_names(F.col("body")), lambda n: F.when(n.isin(*known), n).otherwise("other"))})
    return decoded_rows(rows.dropDuplicates(["seq"]), keep=("client", "fields")).select(
        "seq", "ts", "op", "item_id", "problem", "client", "fields")


DAILY_ACTIVE_ACCOUNTS_SQL = """
WITH r AS (SELECT DISTINCT seq, ts, session_token FROM request_log),
m AS (SELECT r.seq, s.account_id, row_number() OVER (PARTITION BY r.seq ORDER BY s.id) AS rn
      FROM r JOIN sessions s ON s.session_token = r.session_token AND r.ts < s.expires_at
       AND (s.created_at IS NULL OR s.created_at <= r.ts)),
i AS (SELECT r.seq, r.ts, m.account_id FROM r LEFT JOIN (SELECT * FROM m WHERE rn = 1) m USING (seq))
SELECT CAST(ts AS DATE) AS day, count(DISTINCT account_id) AS active_accounts, count(*) AS requests,
       count(*) FILTER (WHERE account_id IS NULL) AS guest_requests
FROM i GROUP BY 1"""

TOP_REQUEST_TOKENS_SQL = """
WITH r AS (SELECT DISTINCT seq, ts, session_token FROM request_log WHERE session_token IS NOT NULL),
m AS (SELECT r.seq, s.account_id, row_number() OVER (PARTITION BY r.seq ORDER BY s.id) AS rn
      FROM r JOIN sessions s ON s.session_token = r.session_token AND r.ts < s.expires_at
       AND (s.created_at IS NULL OR s.created_at <= r.ts)),
i AS (SELECT r.seq, r.session_token, m.account_id FROM r LEFT JOIN (SELECT * FROM m WHERE rn = 1) m USING (seq)),
c AS (SELECT session_token, count(*) AS requests, count(*) FILTER (WHERE account_id IS NULL) AS guest_requests
      FROM i GROUP BY 1)
SELECT CAST(rk AS INTEGER) AS rank, session_token, requests, guest_requests FROM (
  SELECT *, row_number() OVER (ORDER BY requests DESC, session_token) AS rk FROM c) WHERE rk <= 20"""

REQUEST_LATENESS_SQL = """
WITH r AS (SELECT DISTINCT seq, ts FROM request_log),
p AS (SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM r)
SELECT seq, ts, date_diff('microsecond', ts, prev) // 1000000 AS lag_seconds FROM p
WHERE date_diff('microsecond', ts, prev) // 1000000 > 60"""
