"""Property tests: bulk jobs equal a plain one-at-a-time model on small random batches."""

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rota.operators import items, logins
from rota.sources.schemas import SCHEMAS
from tests.oracle import rows_of_spark
from tests.test_items import sequential_replay
from tests.test_logins import model_add_logins

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

item_rows = st.lists(st.tuples(st.integers(0, 3), st.integers(1, 2), st.sampled_from(["a", None]),
                               st.sampled_from([0, 3, -2, 2147480000]),
                               st.dates(dt.date(2023, 12, 1), dt.date(2024, 2, 1))), max_size=6)
commands = st.lists(st.tuples(
    st.integers(0, 3), st.integers(1, 2), st.sampled_from(["complete", "reschedule", "delete", "bogus"]),
    st.one_of(st.none(), st.dates(dt.date(2019, 1, 1), dt.date(2024, 3, 1))),
    st.datetimes(dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 31))), max_size=12)


@SETTINGS
@given(item_rows, commands)
def test_replay_equals_one_at_a_time(spark, rows, cmds):
    cmd_rows = [(seq, ts, iid, acct, op, due) for seq, (iid, acct, op, due, ts) in enumerate(cmds)]
    got = rows_of_spark(items.apply_commands(spark.createDataFrame(rows, SCHEMAS["upkeep_items"]),
                                             spark.createDataFrame(cmd_rows, SCHEMAS["item_commands"])))
    assert got == sequential_replay(rows, cmd_rows)


adds = st.lists(st.tuples(st.integers(0, 4), st.sampled_from(["a", "b", "c", "d"])), max_size=14)


@SETTINGS
@given(adds, st.lists(st.tuples(st.integers(0, 4), st.sampled_from(["a", "b", "z"])), max_size=2,
                      unique_by=lambda t: t[0]))
def test_add_logins_equals_one_at_a_time(spark, rows, stored):
    ts = dt.datetime(2024, 1, 5)
    add_rows = [(seq * 7 % 101, ts, acct, email, "h") for seq, (acct, email) in enumerate(rows)]
    stored_rows = [(a, e, "h") for a, e in stored]
    accounts = spark.createDataFrame([(i, None) for i in range(4)], SCHEMAS["accounts"])
    _, out = logins.add_logins(spark.createDataFrame(stored_rows, SCHEMAS["email_password_logins"]),
                               accounts, spark.createDataFrame(add_rows, SCHEMAS["login_adds"]))
    want = model_add_logins(pd.DataFrame(stored_rows, columns=["account_id", "email", "password_hash"]),
                            pd.DataFrame({"id": range(4)}),
                            pd.DataFrame(add_rows, columns=["seq", "ts", "account_id", "email", "password_hash"]))
    assert {r.seq: r.outcome for r in out.collect()} == {k: v[2] for k, v in want.items()}


attempts = st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3", None]), st.sampled_from(["k1", "k2", "k3", "k1 "]),
                              st.sampled_from(["t" * 10, "t" * 45])), max_size=12)


def model_bootstrap(used, rows, last_account):
    used, out, k = set(used), {}, 0
    for seq, configured, key, token in rows:
        if configured is None:
            o = "not_configured"
        elif key != configured:
            o = "key_mismatch"
        elif key in used:
            o = "key_reused"
        elif len(key) > 44 or len(token) > 44:
            o = "too_long"
        else:
            o, k = "ok", k + 1
            used.add(key)
        out[seq] = (o, last_account + k if o == "ok" else None)
    return out


@SETTINGS
@given(attempts, st.sets(st.sampled_from(["k1", "k2", "k3"]), max_size=1))
def test_bootstrap_equals_one_at_a_time(spark, rows, used):
    # keys and tokens are made up for the test
    ts = dt.datetime(2024, 1, 9)
    att = [(seq * 3 + 1, ts, c, k, tok, "c" * 24) for seq, (c, k, tok) in enumerate(rows)]
    accounts = spark.createDataFrame([(7, None)], SCHEMAS["accounts"])
    keys = spark.createDataFrame([(k, 7, None) for k in used], SCHEMAS["bootstrap_keys"])
    sessions = spark.createDataFrame([(40, 7, "s", None, ts, "c")], SCHEMAS["sessions"])
    new_accounts, new_keys, new_sessions, out = logins.bootstrap_accounts(
        accounts, keys, sessions, spark.createDataFrame(att, SCHEMAS["bootstrap_attempts"]))
    want = model_bootstrap(used, [(a[0], a[2], a[3], a[4]) for a in att], 7)
    assert {r.seq: (r.outcome, r.account_id) for r in out.collect()} == want
    n_ok = sum(1 for o, _ in want.values() if o == "ok")
    assert new_accounts.count() == 1 + n_ok and new_sessions.count() == 1 + n_ok
    assert new_keys.select("key").distinct().count() == new_keys.count()
