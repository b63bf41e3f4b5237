import datetime as dt
import random
import re
from collections import Counter
from urllib.parse import urlencode

import pytest

from rota.operators import replay as operator
from rota.operators import requests as rq
from rota.plans import replay
from rota.sources.schemas import SCHEMAS, STORE_TABLES
from rota.sources.tables import read_current, read_table
from tests.test_requests import model_decode, unquote

T = dt.datetime
D = dt.date


def test_every_request_gets_one_outcome(spark, small_root):
    out = {r.seq: r.outcome for r in replay.apply_request_log(spark, small_root).collect()}
    pre = {r.seq: r.outcome for r in rq.authorize(read_table(spark, small_root, "request_log"),
                                                   read_table(spark, small_root, "sessions")).collect()}
    assert out.keys() == pre.keys() and None not in out.values()
    for seq, outcome in pre.items():
        if outcome != "ok":  # a logout in the log may have ended the session by then
            assert out[seq] in (outcome, "unauthenticated")


def test_replay_applies_tasks_and_logouts(spark, scratch_dir):
    # made-up tokens for the test
    tables = {t: spark.createDataFrame([], SCHEMAS[t]) for t in
              ("accounts", "bootstrap_keys", "email_password_logins", "sessions", "upkeep_items")}
    tables["accounts"] = spark.createDataFrame([(1, None)], SCHEMAS["accounts"])
    tables["sessions"] = spark.createDataFrame([(9, 1, "tok", None, T(2024, 2, 1), "csrf")], SCHEMAS["sessions"])
    tables["upkeep_items"] = spark.createDataFrame([(5, 1, "a", 7, D(2024, 1, 1)), (6, 1, "b", 1, D(2024, 1, 1))],
                                                   SCHEMAS["upkeep_items"])
    ts = T(2024, 1, 10, 8)
    log = spark.createDataFrame([
        (1, ts, "POST", "/core/upkeep/complete/5", "tok", None),
        (2, ts, "DELETE", "/core/upkeep/6", "tok", None),
        (3, ts, "POST", "/core/upkeep", "tok", "title=New&cooldown=3&csrf_token=csrf"),
        (4, ts, "POST", "/core/auth/logout", "tok", None),
        (5, ts, "POST", "/core/auth/login", None, "email=a%40b&password=x"),
        (6, ts, "GET", "/core/upkeep", None, None),
    ], SCHEMAS["request_log"])
    new, outcomes = replay.replay_plain_log(tables, log)
    got = {r.seq: r.outcome for r in outcomes.collect()}
    assert got == {1: "ok", 2: "ok", 3: "ok", 4: "ok", 5: "not_applied", 6: "unauthenticated"}
    items = {r.id: r for r in new["upkeep_items"].collect()}
    assert items[5].due == D(2024, 1, 17) and 6 not in items and items[7].description == "New"
    assert new["sessions"].count() == 0


# ---- the same log, one request at a time ------------------------------------------


def _long(text, limit):
    return len(text or "") > limit


def _padded(text, limit):
    return len(text or "") > limit and text[limit:].rstrip(" ") != ""


def _plus(day, days):
    try:
        return day + dt.timedelta(days=days)
    except OverflowError:
        return None


class OneByOne:
    """The store as the application keeps it: every request reads and writes the current rows."""

    def __init__(self, tables):
        self.accounts = {r["id"]: r["created_at"] for r in tables["accounts"]}
        self.keys = {r["key"]: (r["account_id"], r["consumed_at"]) for r in tables["bootstrap_keys"]}
        self.logins = [list(r) for r in {tuple(r) for r in tables["email_password_logins"]}]
        self.sessions = [tuple(r) for r in sorted(tables["sessions"], key=lambda r: r["id"])]
        self.items = [list(r) for r in {tuple(r) for r in tables["upkeep_items"]}]
        self.last_session = max([0, *(r[0] for r in self.sessions)])

    def open_session(self, r, account):
        self.last_session += 1
        self.sessions.append((self.last_session, account, r.new_session_token, r.ts, r.ts + dt.timedelta(days=1), r.new_csrf_token))

    def login(self, r, f, session):
        owners = [a for a, email, _ in self.logins if email == f["email"]]
        if not owners:
            return "unknown_email"
        if not r.password_ok:
            return "wrong_password"
        if _long(r.new_session_token, 44) or _long(r.new_csrf_token, 24):
            return "too_long"
        if None in (r.new_session_token, r.new_csrf_token):
            return "null_value"
        self.open_session(r, min(owners))

    def bootstrap(self, r, f, session):
        key = next(unquote(p.split("=", 1)[1], True) for p in r.body.split("&") if p.startswith("bootstrap_secret="))
        if r.configured_key is None:
            return "not_configured"
        if key != r.configured_key:
            return "key_mismatch"
        if key in self.keys:
            return "key_reused"
        if _long(key, 44) or _long(r.new_session_token, 44) or _long(r.new_csrf_token, 24):
            return "too_long"
        if None in (r.new_session_token, r.new_csrf_token, r.new_account_id):
            return "null_value"
        self.accounts[r.new_account_id] = r.ts
        self.keys[key] = (r.new_account_id, r.ts)
        self.open_session(r, r.new_account_id)

    def logout(self, r, f, session):
        self.sessions.remove(session)

    def add_login(self, r, f, session):
        if _padded(f["email"], 255) or _padded(r.password_hash, 100):
            return "too_long"
        if session[1] not in self.accounts:
            return "unknown_account"
        if any(a == session[1] for a, _, _ in self.logins):
            return "duplicate_account"
        if any(email == f["email"][:255] for _, email, _ in self.logins):
            return "duplicate_email"
        if r.password_hash is None:
            return "null_value"
        self.logins.append([session[1], f["email"][:255], r.password_hash[:100]])

    def change_password(self, r, f, session):
        if not r.confirm_ok:
            return "confirm_mismatch"
        own = [x for x in self.logins if x[0] == session[1]]
        if not own:
            return "no_login"
        if not r.password_ok:
            return "wrong_password"
        if _long(r.password_hash, 100):
            return "too_long"
        if r.password_hash is None:
            return "null_value"
        for x in own:
            x[2] = r.password_hash

    def create(self, r, f, session):
        digits = f["cooldown"].removeprefix("+") if f["cooldown"][:1] == "+" else f["cooldown"].removeprefix("-")
        if not (digits.isascii() and digits.isdigit()) or not -2**31 <= int(f["cooldown"]) < 2**31:
            return "bad_cooldown"
        due = _plus(r.ts.date(), int(f["cooldown"]))
        if due is None:
            return "date_out_of_range"
        if _padded(f["title"], 255):
            return "too_long"
        if session[1] not in self.accounts:
            return "unknown_account"
        if r.new_item_id is None:
            return "null_value"
        self.items.append([r.new_item_id, session[1], f["title"][:255], int(f["cooldown"]), due])

    def change(self, r, f, session, due):
        own = [x for x in self.items if x[0] == f["item_id"] and x[1] == session[1]]
        dues = [due(x) for x in own]
        for x, day in zip(own, dues):
            x[4] = day or x[4]
        return "no_match" if not own else "date_out_of_range" if None in dues else None

    def complete(self, r, f, session):
        return self.change(r, f, session, lambda x: _plus(r.ts.date(), x[3]))

    def reschedule(self, r, f, session):
        return self.change(r, f, session, lambda x: f["due_date"])

    def delete(self, r, f, session):
        kept = [x for x in self.items if x[0] != f["item_id"] or x[1] != session[1]]
        found, self.items = len(kept) < len(self.items), kept
        return None if found else "no_match"

    def handle(self, r):
        op, fields, problem = model_decode(r.method, r.path, r.body)
        session = next((s for s in self.sessions if s[2] == r.session_token and (s[3] is None or s[3] <= r.ts) and r.ts < s[4]), None)
        if op is None:
            outcome = "not_found"
        elif session is None and op in rq.SESSION_OPS:
            outcome = "unauthenticated"
        elif problem:
            outcome = problem
        elif op in rq.CSRF_OPS and fields["form_csrf_token"] != session[5]:
            outcome = "csrf_mismatch"
        else:
            handler = getattr(self, op, None)
            outcome = (handler(r, fields, session) if handler else None) or "ok"
        return op, session and session[1], outcome

    def rows(self):
        return {"accounts": list(self.accounts.items()), "bootstrap_keys": [(k, *v) for k, v in self.keys.items()],
                "email_password_logins": self.logins, "sessions": self.sessions, "upkeep_items": self.items}


def assert_same_as_one_by_one(tables, log, new, outcomes):
    store = OneByOne({t: df.collect() for t, df in tables.items()})
    want = {r.seq: store.handle(r) for r in sorted(set(log.collect()), key=lambda r: r.seq)}
    got = {r.seq: (r.op, r.account_id, r.outcome) for r in outcomes.collect()}
    assert {s: (got.get(s), w) for s, w in want.items() if got.get(s) != w} == {} and len(got) == len(want)
    for t, rows in store.rows().items():
        columns = [f.name for f in SCHEMAS[t].fields]
        assert Counter(map(tuple, new[t].select(*columns).collect())) == Counter(map(tuple, rows)), t
    return Counter(outcome for _, _, outcome in want.values())


def test_replay_equals_one_request_at_a_time(spark, small_root, odd_root, scratch_dir):
    for root in (small_root, odd_root):
        tables = {t: read_table(spark, root, t).dropDuplicates() for t in STORE_TABLES}
        log = read_table(spark, root, "replay_log")
        seen = assert_same_as_one_by_one(tables, log, *operator.replay_log(tables, log))
        assert len(seen) > 10
    replay.run_replay_log(spark, small_root, scratch_dir)
    assert read_current(spark, scratch_dir, "sessions").count() > 0


def random_log(rng, n):
    """Made-up requests over so few tokens, emails, keys and tasks that most depend on earlier ones."""
    rows = []
    for seq in range(n):
        tokens = ["s0", "s1", None, *(f"n{i}" for i in range(max(0, seq - 12), seq))]
        token = rng.choice(tokens)
        csrf = rng.choice(["c", "c", "c", "x"])
        email = rng.choice(["a@x", "b@x", "c@x", "d@x"])
        method, path, body = rng.choice([
            ("POST", "/core/auth/login", {"email": email, "password": "-"}),
            ("POST", "/core/auth/login", {"email": email, "password": "-"}),
            ("POST", "/core/auth/logout", {}),
            ("POST", "/core/auth/bootstrap", {"bootstrap_secret": rng.choice("kl+m")}),
            ("POST", "/core/account/password", {"email": email, "password": "-", "csrf_token": csrf}),
            ("PUT", "/core/account/password", {"current_password": "-", "confirm_current_password": "-", "new_password": "-",
                                               "csrf_token": csrf}),
            ("POST", "/core/upkeep", {"title": "t", "cooldown": rng.choice(["3", "x", "2147483647"]), "csrf_token": csrf}),
            ("POST", f"/core/upkeep/complete/{rng.randint(1, 6)}", {}),
            ("PATCH", f"/core/upkeep/{rng.randint(1, 6)}", {"due_date": "2024-3-1"}),
            ("DELETE", f"/core/upkeep/{rng.randint(1, 6)}", {}), ("GET", "/core/upkeep", {}), ("GET", "/nothing", {})])
        often = rng.random() < 0.9
        rows.append((seq, T(2024, 2, 1, 8) + dt.timedelta(minutes=seq - rng.choice([0, 0, 0, 5])), method, path, token,
                     urlencode(body) or None, often or None, often, f"h{seq}" if often else None, rng.choice(["k", "l", "+", None]),
                     rng.choice([f"n{seq}", f"n{seq}", "s0", None]), "c", rng.choice([rng.randint(1, 6), None]),
                     rng.choice([100 + seq, 100 + seq, 3, None])))
    return rows + rows[:3]


@pytest.mark.parametrize("seed", range(4))
def test_dense_random_logs_equal_one_request_at_a_time(spark, seed):
    day = T(2024, 1, 31, 9)
    stored = {
        "accounts": [(1, day), (2, None)], "bootstrap_keys": [("m", 2, None)],
        "email_password_logins": [(1, "a@x", "h")],
        "sessions": [(5, 1, "s0", None, T(2024, 2, 3), "c"), (6, 2, "s0", day, T(2024, 2, 3), "c"),
                     (7, 3, "s1", day, T(2024, 2, 1, 9), "c")],
        "upkeep_items": [(1, 1, "a", 2, D(2024, 1, 1)), (1, 1, "b", 2**31 - 1, D(2024, 1, 1)), (2, 2, None, 1, D(2024, 1, 1))],
    }
    tables = {t: spark.createDataFrame(rows, SCHEMAS[t]) for t, rows in stored.items()}
    log = spark.createDataFrame(random_log(random.Random(seed), 120), SCHEMAS["replay_log"])
    assert_same_as_one_by_one(tables, log, *operator.replay_log(tables, log))


def _made_up_log(spark):
    """A log for the tests below, with made-up tokens, and the store before it."""
    tables = {t: spark.createDataFrame([], SCHEMAS[t]) for t in STORE_TABLES}
    tables["accounts"] = spark.createDataFrame([(1, None)], SCHEMAS["accounts"])
    tables["sessions"] = spark.createDataFrame([(9, 1, "tok", None, T(2024, 2, 1), "csrf")], SCHEMAS["sessions"])
    ts, rest = T(2024, 1, 10, 8), (None,) * 8
    return tables, spark.createDataFrame([
        (1, ts, "POST", "/core/upkeep/complete/5", "tok", "csrf_token=csrf", *rest),
        (2, ts, "POST", "/core/upkeep", "tok", "title=New&cooldown=3&csrf_token=csrf", *rest),
    ], SCHEMAS["replay_log"])


def test_whole_requests_are_shuffled_once(spark, capsys):
    tables, log = _made_up_log(spark)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        requests = operator.written(operator.decoded_log(log))
        operator._judged(requests, operator.Store.of(tables, requests)).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    steps = re.findall(r"^\(\d+\) Exchange\nInput[^\n]*", capsys.readouterr().out, re.M)
    assert len([s for s in steps if "title#" in s]) == 1


def test_only_tokens_that_are_compared_are_kept(spark):
    _, log = _made_up_log(spark)
    assert {r.seq: r.sent_csrf_token for r in operator.decoded_log(log).collect()} == {1: None, 2: "csrf"}


def test_visits_read_a_stored_log_without_another_copy(spark, monkeypatch):
    tables, log = _made_up_log(spark)
    stored, copied, write = operator.written(operator.decoded_log(log)), [], operator.written

    def recorded(df):
        out = write(df)
        copied.append(out.count() if "sent_csrf_token" in out.columns else 0)
        return out

    monkeypatch.setattr(operator, "written", recorded)
    assert operator.visits(tables, stored).count() == 0 and not any(copied)
