import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rota.operators import accounts as acc
from rota.operators import logins as lg
from rota.operators import sessions as ss
from rota.plans import accounts as plans
from rota.sources.schemas import SCHEMAS
from rota.sources.tables import read_current, read_table
from tests.oracle import assert_matches_sql

T = dt.datetime


@pytest.mark.parametrize("name,sql", [
    ("login_methods", lg.LOGIN_METHODS_SQL),
    ("login_outcomes", lg.LOGIN_OUTCOMES_SQL),
    ("top_failed_login_emails", lg.TOP_FAILED_LOGIN_EMAILS_SQL),
    ("change_passwords", lg.CHANGE_PASSWORDS_SQL),
    ("email_case_collisions", lg.EMAIL_CASE_COLLISIONS_SQL),
    ("account_summary", acc.ACCOUNT_SUMMARY_SQL),
    ("open_login_sessions", ss.OPEN_LOGIN_SESSIONS_SQL),
    ("reminder_candidates", acc.REMINDER_CANDIDATES_SQL),
    ("login_failure_rate_by_day", lg.LOGIN_FAILURE_RATE_BY_DAY_SQL),
])
def test_login_jobs_match_sql(spark, small_root, odd_root, name, sql):
    for root in (small_root, odd_root):
        assert_matches_sql(getattr(plans, name)(spark, root), root, sql)


def _pdf(path):
    return pd.read_parquet(path)


def too_long(s, n):
    return len(s) > n and s[n:].rstrip(" ") != ""


def model_add_logins(logins, accounts, adds):
    """One insert at a time, in seq order."""
    have_acct = set(logins.account_id)
    have_mail = set(logins.email)
    known = set(accounts.id)
    out = {}
    for r in adds.drop_duplicates().sort_values("seq").itertuples():
        email = r.email[:255] if len(r.email) > 255 and not too_long(r.email, 255) else r.email
        if too_long(r.email, 255) or too_long(r.password_hash, 100):
            o = "too_long"
        elif r.account_id not in known:
            o = "unknown_account"
        elif r.account_id in have_acct:
            o = "duplicate_account"
        elif email in have_mail:
            o = "duplicate_email"
        else:
            o = "ok"
            have_acct.add(r.account_id)
            have_mail.add(email)
        out[r.seq] = (r.account_id, email, o)
    return out


def test_add_logins_equals_sequential_inserts(spark, small_root, odd_root):
    for root in (small_root, odd_root):
        want = model_add_logins(_pdf(f"{root}/email_password_logins.parquet"),
                                _pdf(f"{root}/accounts.parquet"), _pdf(f"{root}/login_adds.parquet"))
        got = {r.seq: (r.account_id, r.email, r.outcome) for r in plans.add_logins(spark, root).collect()}
        assert got == want


def test_add_logins_long_chains_and_order(spark):
    accounts = spark.createDataFrame([(i, None) for i in range(1, 40)], SCHEMAS["accounts"])
    logins = spark.createDataFrame([], SCHEMAS["email_password_logins"])
    ts = T(2024, 1, 3)
    rows = [(1, ts, 1, "a", "h"), (2, ts, 1, "b", "h"), (3, ts, 2, "b", "h")]
    # a chain where each row clashes with the previous on account or on email
    for i in range(30):
        rows.append((100 + i, ts, 10 + (i + 1) // 2, f"chain{i // 2}@x", "h"))
    adds = spark.createDataFrame(rows, SCHEMAS["login_adds"])
    _, out = lg.add_logins(logins, accounts, adds)
    got = {r.seq: r.outcome for r in out.collect()}
    assert (got[1], got[2], got[3]) == ("ok", "duplicate_account", "ok")
    pdf = pd.DataFrame(rows, columns=["seq", "ts", "account_id", "email", "password_hash"])
    want = model_add_logins(pd.DataFrame(columns=["account_id", "email"]),
                            pd.DataFrame({"id": range(1, 40)}), pdf)
    assert got == {k: v[2] for k, v in want.items()}


def test_add_logins_random_conflicts(spark):
    rnd = random.Random(3)
    accounts = spark.createDataFrame([(i, None) for i in range(6)], SCHEMAS["accounts"])
    stored = [(0, "m0", "h")]
    logins = spark.createDataFrame(stored, SCHEMAS["email_password_logins"])
    rows = [(s, T(2024, 1, 1), rnd.randint(0, 6), f"m{rnd.randint(0, 5)}", "h")
            for s in rnd.sample(range(10_000), 40)]
    _, out = lg.add_logins(logins, accounts, spark.createDataFrame(rows, SCHEMAS["login_adds"]))
    got = {r.seq: r.outcome for r in out.collect()}
    want = model_add_logins(pd.DataFrame(stored, columns=["account_id", "email", "password_hash"]),
                            pd.DataFrame({"id": range(6)}),
                            pd.DataFrame(rows, columns=["seq", "ts", "account_id", "email", "password_hash"]))
    assert got == {k: v[2] for k, v in want.items()}


def test_register_accounts_sequential(spark, small_root, odd_root):
    for root in (small_root, odd_root):
        logins = _pdf(f"{root}/email_password_logins.parquet")
        last = _pdf(f"{root}/accounts.parquet").id.max()
        taken = set(logins.email)
        want, k = {}, 0
        for r in _pdf(f"{root}/login_adds.parquet").sort_values("seq").itertuples():
            email = r.email[:255] if len(r.email) > 255 and not too_long(r.email, 255) else r.email
            if too_long(r.email, 255) or len(r.password_hash) > 100:
                want[r.seq] = ("too_long", None, email)
            elif email in taken:
                want[r.seq] = ("duplicate_email", None, email)
            else:
                k += 1
                taken.add(email)
                want[r.seq] = ("ok", last + k, email)
        got = {r.seq: (r.outcome, r.account_id, r.email) for r in plans.register_accounts(spark, root).collect()}
        assert got == want


def test_bootstrap_sequential(spark, small_root, odd_root):
    for root in (small_root, odd_root):
        used = set(_pdf(f"{root}/bootstrap_keys.parquet").key)
        last = _pdf(f"{root}/accounts.parquet").id.max()
        want, k = {}, 0
        for r in _pdf(f"{root}/bootstrap_attempts.parquet").sort_values("seq").itertuples():
            if r.configured_key is None:
                o = "not_configured"
            elif r.key != r.configured_key:
                o = "key_mismatch"
            elif r.key in used:
                o = "key_reused"
            elif len(r.key) > 44 or len(r.session_token) > 44 or len(r.csrf_token) > 24:
                o = "too_long"
            else:
                o = "ok"
                used.add(r.key)
                k += 1
            want[r.seq] = (o, last + k if o == "ok" else None)
        got = {r.seq: (r.outcome, r.account_id) for r in plans.bootstrap_accounts(spark, root).collect()}
        assert got == want


def test_bootstrap_publishes_all_three(spark, small_root, scratch_dir):
    paths = plans.run_bootstrap_accounts(spark, small_root, scratch_dir)
    oks = spark.read.parquet(paths["bootstrap_outcomes"]).filter("outcome = 'ok'")
    n = oks.count()
    accounts = read_current(spark, scratch_dir, "accounts")
    sessions = read_current(spark, scratch_dir, "sessions")
    assert accounts.count() == read_table(spark, small_root, "accounts").count() + n
    new_sessions = sessions.join(oks.select("account_id"), "account_id", "left_semi")
    assert new_sessions.count() == n


def test_open_login_sessions_ids_and_expiry(spark, small_root):
    rows = plans.open_login_sessions(spark, small_root)
    last = read_table(spark, small_root, "sessions").agg(F.max("id")).first()[0]
    got = sorted(rows.collect(), key=lambda r: r.seq)
    assert [r.id for r in got] == list(range(last + 1, last + 1 + len(got)))
    assert all(r.expires_at - r.created_at == dt.timedelta(days=1) for r in got)
    oks = {r.seq for r in plans.login_outcomes(spark, small_root).collect() if r.outcome == "ok"}
    assert {r.seq for r in got} <= oks


def test_change_passwords_latest_ok_wins(spark):
    # hashes are made up for the test
    logins = spark.createDataFrame([(1, "a", "old"), (2, "b", "old2")], SCHEMAS["email_password_logins"])
    ts = T(2024, 1, 1)
    changes = spark.createDataFrame([
        (5, ts, 1, True, True, "h5"), (3, ts, 1, True, True, "h3"), (7, ts, 1, True, False, "h7"),
        (8, ts, 3, False, True, "h8"), (9, ts, 2, True, True, "x" * 101)], SCHEMAS["password_changes"])
    new, out = lg.change_passwords(logins, changes)
    assert {r.account_id: r.password_hash for r in new.collect()} == {1: "h5", 2: "old2"}
    got = {r.seq: r.outcome for r in out.collect()}
    assert got == {5: "ok", 3: "ok", 7: "wrong_password", 8: "confirm_mismatch", 9: "too_long"}
