"""Email logins, password changes, bootstrap keys and account sign-up.

The store allows one login per account and one account per email. Bulk
inserts must give the outcome that the same inserts run one at a time in
``seq`` order would give, where a rejected row never blocks a later one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rota.functions import dates as D
from rota.functions import text as X
from rota.operators.ordering import number_rows
from rota.session import checkpointed

EMAIL_LIMIT = 255
HASH_LIMIT = 100
KEY_LIMIT = 44
TOKEN_LIMIT = 44
CSRF_LIMIT = 24
LOGIN_COLUMNS = ["account_id", "email", "password_hash"]


def account_ids(accounts: DataFrame) -> DataFrame:
    return accounts.select(F.col("id").alias("account_id")).distinct()


def login_methods(accounts: DataFrame, logins: DataFrame) -> DataFrame:
    """Each account's login email (lowest if several), or that a login can be added."""
    emails = logins.groupBy("account_id").agg(F.min("email").alias("email"))
    return (account_ids(accounts).join(emails, "account_id", "left")
            .select("account_id", "email", F.col("email").isNotNull().alias("has_login"),
                    F.col("email").isNull().alias("can_add_login")))


def login_outcomes(attempts: DataFrame, logins: DataFrame) -> DataFrame:
    """``seq, outcome, account_id, email`` of each attempt: ok, unknown_email or wrong_password.

    The typed email must equal a stored one byte for byte. Adaptive
    execution splits the join partition of an email with many attempts.
    """
    by_email = logins.groupBy(F.col("email").alias("_email")).agg(F.min("account_id").alias("account_id"))
    j = attempts.join(by_email, F.col("email") == F.col("_email"), "left").drop("_email")
    outcome = (F.when(F.col("account_id").isNull(), "unknown_email")
               .when(~F.col("password_ok"), "wrong_password").otherwise("ok"))
    return j.select("seq", "ts", "email", outcome.alias("outcome"), "account_id",
                    "session_token", "csrf_token")


def failed_login_emails(attempts: DataFrame, logins: DataFrame, limit: int = 20) -> DataFrame:
    judged = login_outcomes(attempts, logins).filter(F.col("outcome") != "ok")
    per_email = judged.groupBy("email").agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_if(F.col("outcome") == "wrong_password").alias("wrong_password"),
        F.max(F.col("account_id").isNotNull()).alias("known"))
    order = [F.col("failures").desc(), F.col("email").asc()]
    top = per_email.orderBy(*order).limit(limit)
    # at most ``limit`` rows reach this window
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "email", "failures", "wrong_password", "known")


def failure_rate_by_day(attempts: DataFrame, logins: DataFrame) -> DataFrame:
    """Per day: login attempts, failures, unknown emails, failure rate and distinct failing emails."""
    judged = login_outcomes(attempts, logins)
    failed = F.col("outcome") != "ok"
    return judged.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(failed).alias("failures"),
        F.count_if(F.col("outcome") == "unknown_email").alias("unknown_email"),
        (F.count_if(failed) / F.count(F.lit(1))).alias("failure_rate"),
        F.countDistinct(F.when(failed, F.col("email"))).alias("failing_emails"))


def change_passwords(logins: DataFrame, changes: DataFrame):
    """Judge password changes and store each account's latest accepted hash.

    Returns ``(new logins, outcomes)``; outcomes are confirm_mismatch, no_login,
    wrong_password, too_long or ok, tested in that order.
    """
    cmds = changes.dropDuplicates(["seq"])
    holders = logins.select("account_id").distinct().withColumn("_has", F.lit(True))
    j = cmds.join(holders, "account_id", "left")
    outcome = (F.when(~F.col("confirm_ok"), "confirm_mismatch")
               .when(F.col("_has").isNull(), "no_login")
               .when(~F.col("password_ok"), "wrong_password")
               .when(F.length("new_password_hash") > HASH_LIMIT, "too_long")
               .otherwise("ok"))
    judged = j.select("seq", "account_id", outcome.alias("outcome"), "new_password_hash")
    outcomes = judged.select("seq", "account_id", "outcome",
                             F.when(F.col("outcome") == "ok", F.col("new_password_hash"))
                             .alias("new_password_hash"))
    winners = (judged.filter(F.col("outcome") == "ok").groupBy("account_id")
               .agg(F.max(F.struct("seq", "new_password_hash")).alias("_w")))
    new = (logins.join(winners, "account_id", "left")
           .select("account_id", "email",
                   F.coalesce(F.col("_w.new_password_hash"), F.col("password_hash")).alias("password_hash")))
    return new, outcomes


def _accept_rounds(cands: DataFrame) -> DataFrame:
    """Rows of ``cands`` (seq, account_id, email) that one-at-a-time inserts would accept.

    Each round accepts the rows that are the earliest remaining row for both
    their account and their email, then drops remaining rows that share either
    with an accepted one. The earliest remaining row is always accepted, so
    every round makes progress; each round is checkpointed.
    """
    undecided = checkpointed(cands.select("seq", "account_id", "email"))
    accepted = None
    while undecided.take(1):
        first_acct = undecided.groupBy("account_id").agg(F.min("seq").alias("_a"))
        first_mail = undecided.groupBy("email").agg(F.min("seq").alias("_e"))
        winners = (undecided.join(first_acct, "account_id").join(first_mail, "email")
                   .filter((F.col("seq") == F.col("_a")) & (F.col("seq") == F.col("_e")))
                   .select("seq", "account_id", "email"))
        winners = checkpointed(winners)
        accepted = winners if accepted is None else accepted.unionByName(winners)
        undecided = checkpointed(
            undecided.join(winners.select("account_id"), "account_id", "left_anti")
            .join(winners.select("email"), "email", "left_anti"))
    if accepted is None:
        return cands.select("seq", "account_id", "email").limit(0)
    return checkpointed(accepted)


def add_logins(logins: DataFrame, accounts: DataFrame, adds: DataFrame):
    """Insert logins as one-at-a-time inserts in seq order would.

    Returns ``(new logins, outcomes)``. Outcomes, in test order: too_long,
    unknown_account, duplicate_account, duplicate_email, ok.
    """
    stored = logins.select(*LOGIN_COLUMNS).dropDuplicates()
    rows = adds.dropDuplicates(["seq"]).withColumns({
        "_email": X.fit(F.col("email"), EMAIL_LIMIT), "_hash": X.fit(F.col("password_hash"), HASH_LIMIT)})
    known = account_ids(accounts).withColumn("_known", F.lit(True))
    holders = stored.select("account_id").distinct().withColumn("_held", F.lit(True))
    taken = stored.select(F.col("email").alias("_email")).distinct().withColumn("_taken", F.lit(True))
    j = (rows.join(known, "account_id", "left").join(holders, "account_id", "left")
         .join(taken, "_email", "left"))
    static = (F.when(X.too_long(F.col("email"), EMAIL_LIMIT) | X.too_long(F.col("password_hash"), HASH_LIMIT),
                     "too_long")
              .when(F.col("_known").isNull(), "unknown_account")
              .when(F.col("_held").isNotNull(), "duplicate_account")
              .when(F.col("_taken").isNotNull(), "conflict"))
    judged = checkpointed(j.select("seq", "ts", "account_id", "_email", F.col("_hash").alias("password_hash"),
                                   static.alias("_static")))
    cands = judged.filter(F.col("_static").isNull()).select("seq", "account_id", F.col("_email").alias("email"))
    accepted = _accept_rounds(cands)
    first_ok = accepted.groupBy("account_id").agg(F.min("seq").alias("_ok_seq"))
    ok_seqs = accepted.select("seq", F.lit(True).alias("_ok"))
    labelled = judged.join(ok_seqs, "seq", "left").join(first_ok, "account_id", "left")
    outcome = (F.when(F.col("_ok").isNotNull(), "ok")
               .when(F.col("_static").isin("too_long", "unknown_account", "duplicate_account"),
                     F.col("_static"))
               .when(F.col("_ok_seq") < F.col("seq"), "duplicate_account")
               .otherwise("duplicate_email"))
    outcomes = labelled.select("seq", "account_id", F.col("_email").alias("email"), outcome.alias("outcome"))
    new_rows = (labelled.filter(F.col("_ok").isNotNull())
                .select("account_id", F.col("_email").alias("email"), "password_hash"))
    return stored.unionByName(new_rows), outcomes


def register_accounts(accounts: DataFrame, logins: DataFrame, signups: DataFrame):
    """Create an account with its login, or neither, for each (email, password_hash) row.

    Returns ``(new accounts, new logins, outcomes)``; outcomes are too_long,
    duplicate_email or ok, and the k-th accepted row gets account id
    max(accounts.id) + k.
    """
    rows = signups.dropDuplicates(["seq"]).withColumn("_email", X.fit(F.col("email"), EMAIL_LIMIT))
    taken = logins.select(F.col("email").alias("_email")).distinct().withColumn("_taken", F.lit(True))
    long_ = X.too_long(F.col("email"), EMAIL_LIMIT) | (F.length("password_hash") > HASH_LIMIT)
    j = rows.join(taken, "_email", "left").withColumn("_long", long_)
    first = (j.filter(~F.col("_long") & F.col("_taken").isNull())
             .groupBy("_email").agg(F.min("seq").alias("_first")))
    judged = j.join(first, "_email", "left").withColumn(
        "outcome", F.when(F.col("_long"), "too_long")
        .when(F.col("seq") == F.col("_first"), "ok").otherwise("duplicate_email"))
    last_id = F.coalesce(accounts.select(F.max("id")).scalar(), F.lit(0))
    ok = number_rows(judged.filter(F.col("outcome") == "ok"), [F.col("seq")], "account_id", last_id)
    rest = judged.filter(F.col("outcome") != "ok").withColumn("account_id", F.lit(None).cast("long"))
    cols = ["seq", "ts", "outcome", "account_id", F.col("_email").alias("email"), "password_hash"]
    judged_all = ok.select(*cols).unionByName(rest.select(*cols))
    new_accounts = accounts.select("id", "created_at").unionByName(
        ok.select(F.col("account_id").alias("id"), F.col("ts").alias("created_at")))
    new_logins = logins.select(*LOGIN_COLUMNS).unionByName(
        ok.select("account_id", F.col("_email").alias("email"), "password_hash"))
    return new_accounts, new_logins, judged_all.select("seq", "outcome", "account_id", "email")


def bootstrap_accounts(accounts: DataFrame, keys: DataFrame, sessions: DataFrame,
                       attempts: DataFrame):
    """Trade unused one-time keys for accounts with a first session.

    Returns ``(new accounts, new keys, new sessions, outcomes)``. The k-th
    accepted attempt creates account max(accounts.id) + k and session
    max(sessions.id) + k; all three tables come from the same accepted rows.
    """
    rows = attempts.dropDuplicates(["seq"])
    used = keys.select("key").distinct().withColumn("_used", F.lit(True))
    j = rows.join(used, "key", "left")
    long_ = ((F.length("key") > KEY_LIMIT) | (F.length("session_token") > TOKEN_LIMIT)
             | (F.length("csrf_token") > CSRF_LIMIT))
    open_ = (F.col("configured_key").isNotNull() & (F.col("key") == F.col("configured_key"))
             & F.col("_used").isNull())
    staged = j.withColumn("_open", open_).withColumn("_long", long_)
    first = (staged.filter(F.col("_open") & ~F.col("_long")).groupBy("key")
             .agg(F.min("seq").alias("_first")))
    s = staged.join(first, "key", "left")
    outcome = (F.when(F.col("configured_key").isNull(), "not_configured")
               .when(F.col("key") != F.col("configured_key"), "key_mismatch")
               .when(F.col("_used").isNotNull() | (F.col("_first") < F.col("seq")), "key_reused")
               .when(F.col("_long"), "too_long")
               .otherwise("ok"))
    judged = s.withColumn("outcome", outcome)
    ok = number_rows(judged.filter(F.col("outcome") == "ok"), [F.col("seq")], "_k", 0)
    last_account = F.coalesce(accounts.select(F.max("id")).scalar(), F.lit(0))
    last_session = F.coalesce(sessions.select(F.max("id")).scalar(), F.lit(0))
    ok = ok.withColumn("account_id", last_account + F.col("_k")).withColumn(
        "_session_id", last_session + F.col("_k"))
    rest = judged.filter(F.col("outcome") != "ok").withColumn("account_id", F.lit(None).cast("long"))
    outcomes = ok.select("seq", "outcome", "account_id").unionByName(
        rest.select("seq", "outcome", "account_id"))
    new_accounts = accounts.select("id", "created_at").unionByName(
        ok.select(F.col("account_id").alias("id"), F.col("ts").alias("created_at")))
    new_keys = keys.select("key", "account_id", "consumed_at").unionByName(
        ok.select("key", "account_id", F.col("ts").alias("consumed_at")))
    new_sessions = sessions.select("id", "account_id", "session_token", "created_at", "expires_at",
                                   "csrf_token").unionByName(
        ok.select(F.col("_session_id").alias("id"), "account_id", "session_token",
                  F.col("ts").alias("created_at"), D.plus_one_day(F.col("ts")).alias("expires_at"),
                  "csrf_token"))
    return new_accounts, new_keys, new_sessions, outcomes


def case_collisions(logins: DataFrame) -> DataFrame:
    """Stored emails equal after trimming white space and Unicode lower-casing."""
    ws = r"\p{IsWhite_Space}"
    normalized = F.lower(F.regexp_replace(F.col("email"), rf"\A{ws}+|{ws}+\z", ""))
    rows = logins.select("account_id", "email").dropDuplicates()
    return (rows.groupBy(normalized.alias("normalized"))
            .agg(F.array_sort(F.collect_set("email")).alias("emails"),
                 F.countDistinct("account_id").alias("accounts"))
            .filter(F.size("emails") >= 2))


LOGIN_METHODS_SQL = """
WITH e AS (SELECT account_id, min(email) AS email FROM email_password_logins GROUP BY 1)
SELECT a.id AS account_id, e.email, e.email IS NOT NULL AS has_login, e.email IS NULL AS can_add_login
FROM (SELECT DISTINCT id FROM accounts) a LEFT JOIN e ON e.account_id = a.id"""

LOGIN_OUTCOMES_SQL = """
WITH e AS (SELECT email, min(account_id) AS account_id FROM email_password_logins GROUP BY 1)
SELECT l.seq, CASE WHEN e.account_id IS NULL THEN 'unknown_email'
                   WHEN NOT l.password_ok THEN 'wrong_password' ELSE 'ok' END AS outcome, e.account_id
FROM login_attempts l LEFT JOIN e USING (email)"""

TOP_FAILED_LOGIN_EMAILS_SQL = """
WITH e AS (SELECT email, min(account_id) AS account_id FROM email_password_logins GROUP BY 1),
f AS (SELECT l.email, e.account_id IS NOT NULL AS known, NOT l.password_ok AND e.account_id IS NOT NULL AS wp
      FROM login_attempts l LEFT JOIN e USING (email) WHERE e.account_id IS NULL OR NOT l.password_ok),
g AS (SELECT email, count(*) AS failures, count(*) FILTER (WHERE wp) AS wrong_password, bool_or(known) AS known
      FROM f GROUP BY 1)
SELECT CAST(rk AS INTEGER) AS rank, email, failures, wrong_password, known FROM (
  SELECT *, row_number() OVER (ORDER BY failures DESC, email) AS rk FROM g) WHERE rk <= 20"""

CHANGE_PASSWORDS_SQL = """
WITH c AS (SELECT DISTINCT * FROM password_changes)
SELECT seq, account_id, o AS outcome, CASE WHEN o = 'ok' THEN new_password_hash END AS new_password_hash
FROM (SELECT c.*, CASE WHEN NOT confirm_ok THEN 'confirm_mismatch'
        WHEN account_id NOT IN (SELECT account_id FROM email_password_logins) THEN 'no_login'
        WHEN NOT password_ok THEN 'wrong_password'
        WHEN length(new_password_hash) > 100 THEN 'too_long' ELSE 'ok' END AS o FROM c)"""

EMAIL_CASE_COLLISIONS_SQL = """
WITH d AS (SELECT DISTINCT account_id, email FROM email_password_logins),
n AS (SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS normalized, email, account_id FROM d)
SELECT normalized, list_sort(list(DISTINCT email)) AS emails, count(DISTINCT account_id) AS accounts
FROM n GROUP BY 1 HAVING count(DISTINCT email) >= 2"""

LOGIN_FAILURE_RATE_BY_DAY_SQL = """
WITH e AS (SELECT email, min(account_id) AS account_id FROM email_password_logins GROUP BY 1),
j AS (SELECT l.*, CASE WHEN e.account_id IS NULL THEN 'unknown_email'
                       WHEN NOT l.password_ok THEN 'wrong_password' ELSE 'ok' END AS outcome
      FROM login_attempts l LEFT JOIN e USING (email))
SELECT CAST(ts AS DATE) AS day, count(*) AS attempts, count(*) FILTER (WHERE outcome <> 'ok') AS failures,
       count(*) FILTER (WHERE outcome = 'unknown_email') AS unknown_email,
       count(*) FILTER (WHERE outcome <> 'ok') / count(*) AS failure_rate,
       count(DISTINCT email) FILTER (WHERE outcome <> 'ok') AS failing_emails
FROM j GROUP BY 1"""
