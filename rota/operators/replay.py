"""A raw request log applied to the whole store, as if one request at a time in arrival order.

What a request may do depends on earlier ones: a login opens the session that
later requests send, a logout ends it, a new login's email can sign in. Only
four operations change what others are allowed to do: login, bootstrap, logout
and add_login. They are settled first, in rounds. Each round judges all of them
against the store and the effects that the round before it found, always
looking at effects of lower ``seq`` only. So after n rounds every request is
right whose chain of dependencies has at most n links, and once a round finds the
effects of the one before it, all are. The rounds grow with the longest chain,
such as sign in, add a login, sign in with it, sign out, and not with the log.

All other requests are then judged once. Every lookup is an equi-join with one
row per email, account or key, or with the few sessions that share a token.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rota.functions import dates as D
from rota.functions import text as X
from rota.operators import items as item_ops
from rota.operators.logins import CSRF_LIMIT, EMAIL_LIMIT, HASH_LIMIT, KEY_LIMIT, LOGIN_COLUMNS, TOKEN_LIMIT
from rota.operators.ordering import number_rows
from rota.operators.requests import CSRF_OPS, decoded_rows, refusal
from rota.operators.sessions import SESSION_COLUMNS, live_at
from rota.session import written

SIGN_IN_OPS = ("login", "bootstrap", "logout", "add_login")
FACTS = ("confirm_ok", "password_ok", "password_hash", "configured_key",
         "new_session_token", "new_csrf_token", "new_item_id", "new_account_id")
# What is read of a request once it is judged.
JUDGED = ("seq", "ts", "op", "account_id", "outcome", "item_id", "title", "cooldown", "due_date", "new_item_id", "password_hash")
STORED = -2**63  # stands for the seq of rows that were there before the log


def _yes(verdict: str) -> Column:
    return F.coalesce(F.col(verdict), F.lit(False))


def _over(column: str, limit: int) -> Column:
    return F.coalesce(F.length(column) > limit, F.lit(False))


@dataclass
class Store:
    """The store before the log, reduced to what the rounds look up: each value with the seq since which it is there."""

    sessions: DataFrame  # session_token, since, id, account_id, csrf_token, created_at, expires_at, closed (seq)
    emails: DataFrame    # email, since, account_id
    holders: DataFrame   # account_id, since: accounts with a login
    accounts: DataFrame  # account_id, since
    keys: DataFrame      # key, since: used one-time keys

    @classmethod
    def of(cls, tables: dict[str, DataFrame], requests: DataFrame) -> Store:
        since = F.lit(STORED).alias("since")
        sent = requests.select("session_token").dropna().distinct()
        logins = tables["email_password_logins"]
        return cls(
            sessions=written(tables["sessions"].join(sent, "session_token", "left_semi").select(
                "session_token", since, "id", "account_id", "csrf_token", "created_at", "expires_at",
                F.lit(None).cast("long").alias("closed"))),
            emails=written(logins.groupBy("email").agg(F.min("account_id").alias("account_id")).select(
                "email", since, "account_id")),
            holders=written(logins.select("account_id", since).distinct()),
            accounts=written(tables["accounts"].select(F.col("id").alias("account_id"), since).distinct()),
            keys=written(tables["bootstrap_keys"].select("key", since).distinct()))

    def after(self, effects: DataFrame) -> Store:
        """The store with the effects of accepted sign-in requests."""
        def of(*ops: str) -> DataFrame:
            return effects.filter(F.col("op").isin(*ops))

        opened = of("login", "bootstrap").select(
            F.col("new_session_token").alias("session_token"), F.col("seq").alias("since"), F.lit(0).cast("long").alias("id"),
            F.col("owner").alias("account_id"), F.col("new_csrf_token").alias("csrf_token"),
            F.col("ts").alias("created_at"), D.plus_one_day(F.col("ts")).alias("expires_at"))
        closed = of("logout").groupBy(F.col("session.since").alias("since"), F.col("session.id").alias("id")).agg(
            F.min("seq").alias("closed"))
        added = of("add_login").select(F.col("stored_email").alias("email"), F.col("seq").alias("since"), "account_id")
        first = F.min(F.struct("since", "account_id"))
        return Store(
            sessions=self.sessions.drop("closed").unionByName(opened).join(closed, ["since", "id"], "left"),
            emails=self.emails.unionByName(added).groupBy("email").agg(first.alias("first")).select("email", "first.*"),
            holders=_first(self.holders.unionByName(added.select("account_id", "since")), "account_id"),
            accounts=_first(self.accounts.unionByName(of("bootstrap").select(
                F.col("owner").alias("account_id"), F.col("seq").alias("since"))), "account_id"),
            keys=_first(self.keys.unionByName(of("bootstrap").select(
                F.col("bootstrap_secret").alias("key"), F.col("seq").alias("since"))), "key"))


def _first(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(F.min("since").alias("since"))


def _sessions_of(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """(seq, session): the session behind each request's cookie at that moment, the oldest of several."""
    s = sessions.withColumnsRenamed({"account_id": "_account", "csrf_token": "_csrf"})
    there = (live_at(F.col("ts"), F.col("created_at"), F.col("expires_at")) & (F.col("since") < F.col("seq"))
             & (F.col("closed").isNull() | (F.col("closed") >= F.col("seq"))))
    csrf = F.when(F.col("op").isin(*CSRF_OPS), F.col("_csrf"))  # no other request is compared with it
    return requests.select("seq", "ts", "op", "session_token").join(s, "session_token").filter(there).groupBy("seq").agg(
        F.min(F.struct("since", "id", F.col("_account").alias("account_id"), csrf.alias("csrf_token"))).alias("session"))


def _look_up(keys: DataFrame, table: DataFrame, column: str, out: str, value: str = "since") -> DataFrame:
    """(seq, ``out``): the ``value`` that ``table`` had for the key of each request before it. ``keys`` holds seq and key."""
    known = table.select(F.col(column).alias("key"), "since", F.col(value).alias(out))
    return keys.join(known, "key").filter("since < seq").groupBy("seq").agg(F.min(out).alias(out))


def _judged(requests: DataFrame, store: Store) -> DataFrame:
    """Requests with ``session``, ``account_id``, ``outcome`` and ``owner``, the account of a session they open.

    Tests that need the task table are left out. Look-ups take the keys of the
    requests that ask for them, so that whole requests are shuffled once, by
    ``seq``. Repeats of a ``seq`` collapse.
    """
    op = F.col("op")

    def keys(column: str, *ops: str) -> DataFrame:
        return requests.filter(op.isin(*ops)).select("seq", F.col(column).alias("key"))

    callers = _sessions_of(requests.filter(op.isin("add_login", "change_password", "create")), store.sessions).select(
        "seq", F.col("session.account_id").alias("key"))
    r = requests.drop("session_token").repartition("seq").dropDuplicates(["seq"])
    for found in (_sessions_of(requests, store.sessions),
                  _look_up(keys("stored_email", "login", "add_login"), store.emails, "email", "email_owner", "account_id"),
                  _look_up(callers, store.holders, "account_id", "has_login"),
                  _look_up(callers, store.accounts, "account_id", "has_account"),
                  _look_up(keys("bootstrap_secret", "bootstrap"), store.keys, "key", "used")):
        r = r.join(found, "seq", "left")
    r = r.withColumns({"authenticated": F.col("session").isNotNull(), "account_id": F.col("session.account_id"),
                       "csrf_token": F.col("session.csrf_token")}).withColumn("outcome", refusal())
    passed = F.col("outcome") == "ok"
    key, new_hash = F.col("bootstrap_secret"), F.col("password_hash")
    long_tokens = _over("new_session_token", TOKEN_LIMIT) | _over("new_csrf_token", CSRF_LIMIT)
    no_tokens = F.col("new_session_token").isNull() | F.col("new_csrf_token").isNull()
    tests = {
        "login": F.when(F.col("email_owner").isNull(), "unknown_email").when(~_yes("password_ok"), "wrong_password")
        .when(long_tokens, "too_long").when(no_tokens, "null_value"),
        "bootstrap": F.when(F.col("configured_key").isNull(), "not_configured")
        .when(key != F.col("configured_key"), "key_mismatch").when(F.col("used").isNotNull(), "key_reused")
        .when(_over("bootstrap_secret", KEY_LIMIT) | long_tokens, "too_long")
        .when(no_tokens | F.col("new_account_id").isNull(), "null_value"),
        "add_login": F.when(F.coalesce(X.too_long(F.col("email"), EMAIL_LIMIT) | X.too_long(new_hash, HASH_LIMIT),
                                       F.lit(False)), "too_long")
        .when(F.col("has_account").isNull(), "unknown_account").when(F.col("has_login").isNotNull(), "duplicate_account")
        .when(F.col("email_owner").isNotNull(), "duplicate_email").when(new_hash.isNull(), "null_value"),
        "change_password": F.when(~_yes("confirm_ok"), "confirm_mismatch").when(F.col("has_login").isNull(), "no_login")
        .when(~_yes("password_ok"), "wrong_password").when(_over("password_hash", HASH_LIMIT), "too_long")
        .when(new_hash.isNull(), "null_value"),
        "create": F.coalesce(item_ops.creation_problem(F.to_date("ts"), F.col("title"), F.col("cooldown"),
                                                       F.col("has_account").isNotNull()),
                             F.when(F.col("new_item_id").isNull(), "null_value")),
    }
    outcome = F.when(~passed, F.col("outcome"))
    for name, problem in tests.items():
        outcome = outcome.when(op == name, F.coalesce(problem, F.lit("ok")))
    return r.withColumn("owner", F.when(op == "login", F.col("email_owner")).when(
        op == "bootstrap", F.col("new_account_id"))).withColumn("outcome", outcome.otherwise("ok")).drop(
        "email_owner", "has_login", "has_account", "used")


def _settled_effects(requests: DataFrame, store: Store) -> DataFrame:
    """The accepted sign-in requests, judged in rounds until a round changes nothing."""
    sign_ins = written(requests.filter(F.col("op").isin(*SIGN_IN_OPS) & F.col("problem").isNull()))
    shown = ["seq", "owner", "account_id", "session"]
    now, effects, size = store, None, -1
    while True:
        found = written(_judged(sign_ins, now).filter(F.col("outcome") == "ok"))
        count = found.count()
        if count == size and found.select(*shown).subtract(effects.select(*shown)).isEmpty():
            return found
        now, effects, size = store.after(found), found, count


def _task_changes(items: DataFrame, judged: DataFrame):
    """(new task table, outcomes of complete, reschedule and delete).

    A command reaches the rows of its id and account that are there at its
    moment: stored, or created by an earlier request, and not deleted since.
    """
    created = judged.filter((F.col("op") == "create") & (F.col("outcome") == "ok"))
    days = D.strict_int(F.col("cooldown"))
    rows = item_ops.distinct_rows(items).withColumn("since", F.lit(STORED)).unionByName(created.select(
        F.col("new_item_id").alias("id"), "account_id", X.fit(F.col("title"), item_ops.DESCRIPTION_LIMIT).alias("description"),
        days.alias("cooldown_days"), D.add_days_checked(F.to_date("ts"), days).alias("due"), F.col("seq").alias("since")))
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    commands = judged.filter((F.col("outcome") == "ok") & F.col("op").isin(*item_ops.OPS)).select(
        "seq", "op", "due_date", F.to_date("ts").alias("day"), F.col("item_id").cast("long").alias("id"), "account_id")
    rows, commands = written(rows), written(commands)

    touched = rows.join(commands.select(*item_ops.KEY).distinct(), item_ops.KEY, "left_semi")
    deleted = touched.join(commands.filter("op = 'delete'").select(*item_ops.KEY, "seq"), item_ops.KEY).filter(
        "seq > since").groupBy("row").agg(F.min("seq").alias("gone"))
    spans = written(touched.join(deleted, "row", "left").select(*item_ops.KEY, "row", "cooldown_days", "since", "gone"))
    there = (F.col("since") < F.col("seq")) & (F.col("gone").isNull() | (F.col("gone") >= F.col("seq")))
    in_range = D.in_date_range(F.col("day"), F.col("cooldown_days"))
    met = commands.join(spans, item_ops.KEY).filter(there).withColumn("fits", (F.col("op") != "complete") | in_range)

    reached = met.groupBy("seq").agg(F.min("fits").alias("fits"))
    outcome = (F.when(F.col("fits").isNull(), "no_match").when(~F.col("fits"), "date_out_of_range").otherwise("ok"))
    outcomes = commands.select("seq").join(reached, "seq", "left").select("seq", outcome.alias("handled"))

    due = F.when(F.col("op") == "complete", D.add_days_checked(F.col("day"), F.col("cooldown_days"))).otherwise(F.col("due_date"))
    last = met.filter(F.col("fits")).groupBy("row").agg(
        F.max(F.struct("seq", "op", due.alias("due"))).alias("last"))
    after = rows.join(last, "row", "left").filter("last is null or last.op <> 'delete'")
    return after.select("id", "account_id", "description", "cooldown_days",
                        F.coalesce("last.due", "due").alias("due")), outcomes


def decoded_log(log: DataFrame) -> DataFrame:
    """The requests of ``log`` as the replay reads them, a row each; repeated deliveries may stay."""
    return decoded_rows(log, keep=FACTS).drop("form_csrf_token").withColumns({
        "stored_email": F.when(F.col("op") == "add_login", X.fit(F.col("email"), EMAIL_LIMIT)).otherwise(F.col("email")),
        "sent_csrf_token": F.when(F.col("op").isin(*CSRF_OPS), F.col("sent_csrf_token"))})


def _applied(tables: dict[str, DataFrame], requests: DataFrame):
    """(accepted sign-in requests, all judged requests, new task table). ``requests`` is read several times."""
    before = Store.of(tables, requests)
    effects = _settled_effects(requests, before)
    judged = written(_judged(requests, before.after(effects)).select(*JUDGED, F.col("session.since").alias("session_since")))
    items, handled = _task_changes(tables["upkeep_items"], judged)
    return effects, judged.join(handled, "seq", "left").withColumn("outcome", F.coalesce("handled", "outcome")), items


def replay_log(tables: dict[str, DataFrame], log: DataFrame):
    """Apply every distinct-seq request of ``log``, in ascending ``seq``, to the five store ``tables``.

    ``log`` has the columns of the ``replay_log`` table: a request log with the
    verdicts, hashes and keys that its bodies can't show, and the tokens and
    ids to use for new rows. A null verdict counts as false. A request that
    passes every test but would store a null is ``null_value`` and changes nothing.

    Returns ``(new tables, outcomes)``; outcomes are seq, op, account_id (of the
    caller's session) and outcome. The new tables hold distinct rows.
    """
    effects, judged, items = _applied(tables, written(decoded_log(log)))
    outcomes = judged.select("seq", "op", "account_id", "outcome")
    return {**_changed_accounts(tables, effects, judged), "upkeep_items": items}, outcomes


def visits(tables: dict[str, DataFrame], decoded: DataFrame) -> DataFrame:
    """What is done with each session that a login or a one-time key opens in the log.

    ``decoded`` comes from :func:`decoded_log` and is best stored, as it is read several times. Columns: seq (of the opening
    request), account_id, opened_at, requests (sent with the session, whatever
    their outcome), changes (accepted ones to tasks), last_request_at and signed_out.
    """
    effects, judged, _ = _applied(tables, decoded)
    changed = F.col("op").isin("create", *item_ops.OPS) & (F.col("outcome") == "ok")
    used = judged.filter(F.col("session_since") != STORED).groupBy(F.col("session_since").alias("seq")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(changed).alias("changes"), F.max("ts").alias("last_request_at"),
        F.bool_or((F.col("op") == "logout") & (F.col("outcome") == "ok")).alias("signed_out"))
    opened = effects.filter("op in ('login', 'bootstrap')").select(
        "seq", F.col("owner").alias("account_id"), F.col("ts").alias("opened_at"))
    return opened.join(used, "seq", "left").fillna({"requests": 0, "changes": 0, "signed_out": False})


def _changed_accounts(tables: dict[str, DataFrame], effects: DataFrame, judged: DataFrame) -> dict[str, DataFrame]:
    """The new accounts, keys, logins and sessions."""
    new = effects.filter("op = 'bootstrap'")
    added = effects.filter("op = 'add_login'").select(
        "account_id", F.col("stored_email").alias("email"), X.fit(F.col("password_hash"), HASH_LIMIT).alias("password_hash"))
    hashes = judged.filter("op = 'change_password' and outcome = 'ok'").groupBy("account_id").agg(
        F.max_by("password_hash", "seq").alias("_hash"))
    logins = tables["email_password_logins"].select(*LOGIN_COLUMNS).distinct().unionByName(added)
    last_id = F.coalesce(tables["sessions"].select(F.max("id")).scalar(), F.lit(0))
    opened = number_rows(effects.filter("op in ('login', 'bootstrap')"), [F.col("seq")], "id", last_id)
    closed = effects.filter("op = 'logout'").select("session.since", "session.id").distinct()
    old = tables["sessions"].select(*SESSION_COLUMNS).distinct().join(
        closed.filter(F.col("since") == STORED).select("id"), "id", "left_anti")
    opened = opened.join(closed.select(F.col("since").alias("seq")), "seq", "left_anti").select(
        "id", F.col("owner").alias("account_id"), F.col("new_session_token").alias("session_token"),
        F.col("ts").alias("created_at"), D.plus_one_day(F.col("ts")).alias("expires_at"),
        F.col("new_csrf_token").alias("csrf_token"))
    return {
        "accounts": tables["accounts"].select("id", "created_at").distinct().unionByName(
            new.select(F.col("owner").alias("id"), F.col("ts").alias("created_at"))),
        "bootstrap_keys": tables["bootstrap_keys"].select("key", "account_id", "consumed_at").distinct().unionByName(
            new.select(F.col("bootstrap_secret").alias("key"), F.col("owner").alias("account_id"),
                       F.col("ts").alias("consumed_at"))),
        "email_password_logins": logins.join(hashes, "account_id", "left").select(
            "account_id", "email", F.coalesce("_hash", "password_hash").alias("password_hash")),
        "sessions": old.unionByName(opened),
    }
