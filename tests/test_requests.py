import datetime as dt
import re
import urllib.parse

import pytest

from rota.operators import requests as rq
from rota.operators import sessions as ss
from rota.plans import requests as plans
from rota.sources.schemas import SCHEMAS
from rota.sources.tables import read_table
from tests.oracle import assert_matches_sql, rows_of_spark

T = dt.datetime


@pytest.mark.parametrize("name,sql", [
    ("resolve_request_identity", ss.RESOLVE_REQUEST_IDENTITY_SQL),
    ("live_sessions_at", ss.LIVE_SESSIONS_AT_SQL),
    ("duplicate_session_tokens", ss.DUPLICATE_SESSION_TOKENS_SQL),
    ("expired_sessions", ss.EXPIRED_SESSIONS_SQL),
    ("daily_active_accounts", rq.DAILY_ACTIVE_ACCOUNTS_SQL),
    ("top_request_tokens", rq.TOP_REQUEST_TOKENS_SQL),
    ("request_lateness", rq.REQUEST_LATENESS_SQL),
    ("close_sessions", ss.CLOSE_SESSIONS_SQL),
])
def test_session_jobs_match_sql(spark, small_root, odd_root, name, sql):
    for root in (small_root, odd_root):
        assert_matches_sql(getattr(plans, name)(spark, root), root, sql)


# ---- a plain per-row model of routing and form decoding -------------------------

FIXED = {(m, p): op for m, p, op in rq.FIXED_ROUTES}
WS = r"[\s\u0085   -     　]"
DATE_RE = re.compile(rf"{WS}*([0-9]{{1,4}}|[+-][0-9]+)-{WS}*([0-9]{{1,2}})-{WS}*([0-9]{{1,2}}){WS}*")


def strict_int(s):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s, flags=re.ASCII):
        return None
    v = int(s)
    return v if -2**31 <= v < 2**31 else None


def lenient_date(s):
    m = DATE_RE.fullmatch(s) if s is not None else None
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def unquote(s, plus):
    if plus:
        s = s.replace("+", " ")
    return urllib.parse.unquote(s, errors="replace")


def model_decode(method, path, body):
    p = path.split("?", 1)[0]
    op, seg = FIXED.get((method, p)), None
    for m, pattern, name in rq.ID_ROUTES:
        mm = re.fullmatch(pattern.replace(r"\A", "").replace(r"\z", ""), p)
        if method == m and mm:
            op, seg = name, mm.group(1)
    if op is None:
        return None, {}, "not_found"
    pairs = []
    for part in (body or "").split("&"):
        if part == "":
            continue
        name, _, value = part.partition("=") if "=" in part else (part, "", "")
        pairs.append((unquote(name, True), unquote(value, True)))
    values = {}
    for n, v in pairs:
        values.setdefault(n, []).append(v)
    item_id = strict_int(unquote(seg, False)) if seg is not None else None
    if seg is not None and item_id is None:
        return op, {}, "bad_path"
    need = rq.REQUIRED_FIELDS.get(op, ())
    if any(len(values.get(f, [])) != 1 for f in need):
        return op, {}, "bad_form"
    one = {k: v[0] for k, v in values.items() if len(v) == 1}
    if op == "reschedule" and lenient_date(one["due_date"]) is None:
        return op, {}, "bad_form"
    out = {"item_id": item_id}
    if op == "create":
        out.update(title=one["title"], cooldown=one["cooldown"], form_csrf_token=one["csrf_token"])
    if op == "reschedule":
        out["due_date"] = lenient_date(one["due_date"])
    if op in ("add_login", "login"):
        out["email"] = one["email"]
    if op in ("add_login", "change_password"):
        out["form_csrf_token"] = one["csrf_token"]
    return op, out, None


def test_decode_matches_row_model(spark, small_root, odd_root):
    for root in (small_root, odd_root):
        log = read_table(spark, root, "request_log")
        got = {r.seq: r for r in plans.decode_requests(spark, root).collect()}
        raw = {r.seq: r for r in log.collect()}
        assert set(got) == set(raw)
        for seq, r in raw.items():
            op, fields, problem = model_decode(r.method, r.path, r.body)
            g = got[seq]
            assert (g.op, g.problem) == (op, problem), (r, g)
            for col in ("item_id", "title", "cooldown", "due_date", "email", "form_csrf_token"):
                assert getattr(g, col) == fields.get(col), (col, r, g)


def test_path_and_form_edge_cases(spark):
    # tokens and form values are made up for the test
    ts = T(2024, 1, 10)
    rows = [
        (1, ts, "PATCH", "/core/upkeep/%31%32", "tok", "due_date=2024-1-20"),
        (2, ts, "PATCH", "/core/upkeep/12", "tok", "due_date=%2B002024-01-01"),
        (3, ts, "PATCH", "/core/upkeep/12", "tok", "due_date=2024-02-30"),
        (4, ts, "POST", "/core/upkeep/complete/abc", "tok", None),
        (5, ts, "POST", "/core/upkeep", "tok", "title=a%zz+b&cooldown=7&csrf_token=x"),
        (6, ts, "POST", "/core/upkeep", "tok", "title=a&title=b&cooldown=7&csrf_token=x"),
        (7, ts, "GET", "/Core/Upkeep", "tok", None),
        (8, ts, "GET", "/core/upkeep?x=1", None, None),
        (9, ts, "POST", "/core/upkeep/complete/99999999999", "tok", None),
        (10, ts, "PATCH", "/core/upkeep/5", "tok", "due_date=2024-01-15T10:00"),
        (11, ts, "POST", "/core/upkeep/complete/+5", "tok", None),
    ]
    log = spark.createDataFrame(rows, SCHEMAS["request_log"])
    got = {r.seq: r for r in rq.decode(log).collect()}
    assert got[1].item_id == 12 and got[1].due_date == dt.date(2024, 1, 20)
    assert got[2].due_date == dt.date(2024, 1, 1)
    assert got[3].problem == "bad_form" and got[3].item_id is None
    assert got[4].problem == "bad_path"
    assert got[5].title == "a%zz b" and got[5].problem is None
    assert got[6].problem == "bad_form"
    assert got[7].problem == "not_found" and got[8].op == "view_board"
    assert got[9].problem == "bad_path" and got[10].problem == "bad_form"
    assert got[11].item_id == 5


def test_identity_boundaries(spark):
    # tokens are made up for the test
    sessions = spark.createDataFrame([
        (5, 1, "A", None, T(2024, 1, 2), "c5"),
        (3, 2, "A", T(2024, 1, 1), T(2024, 1, 2), "c3"),
        (7, 3, "B", T(2024, 1, 5), T(2024, 1, 6), "c7"),
    ], SCHEMAS["sessions"])
    log = spark.createDataFrame([
        (1, T(2024, 1, 1, 23, 59, 59, 999999), "GET", "/", "A", None),
        (2, T(2024, 1, 2), "GET", "/", "A", None),
        (3, T(2024, 1, 4), "GET", "/", "B", None),
        (4, T(2024, 1, 5, 1), "GET", "/", "b", None),
        (5, T(2024, 1, 5, 1), "GET", "/", None, None),
        (6, T(2024, 1, 5, 1), "GET", "/", "B", None),
        (6, T(2024, 1, 5, 1), "GET", "/", "B", None),
    ], SCHEMAS["request_log"])
    got = {r.seq: r for r in ss.resolve_identity(log, sessions).collect()}
    assert len(got) == 6
    assert got[1].session_id == 3 and got[1].csrf_token == "c3"
    assert not got[2].authenticated and not got[3].authenticated and not got[4].authenticated
    assert not got[5].authenticated and got[6].account_id == 3


def test_authorize_outcomes(spark):
    # tokens, CSRF values and passwords are made up for the test
    sessions = spark.createDataFrame([(1, 10, "A", None, T(2024, 2, 1), "csrf")], SCHEMAS["sessions"])
    ts = T(2024, 1, 10)
    log = spark.createDataFrame([
        (1, ts, "POST", "/core/upkeep", "A", "title=t&cooldown=1&csrf_token=wrong"),
        (2, ts, "POST", "/core/upkeep/complete/3", "A", "csrf_token=wrong"),
        (3, ts, "POST", "/core/upkeep", None, "title=t&cooldown=1&csrf_token=csrf"),
        (4, ts, "POST", "/core/auth/login", None, "email=a&password=b"),
        (5, ts, "GET", "/nope", "A", None),
        (6, ts, "POST", "/core/upkeep", "A", "title=t&cooldown=1&csrf_token=csrf"),
        (7, ts, "PATCH", "/core/upkeep/x", "A", None),
    ], SCHEMAS["request_log"])
    got = {r.seq: r.outcome for r in rq.authorize(log, sessions).collect()}
    assert got == {1: "csrf_mismatch", 2: "ok", 3: "unauthenticated", 4: "ok", 5: "not_found",
                   6: "ok", 7: "bad_path"}


def test_close_sessions_keeps_other_sessions(spark, small_root):
    # tokens are made up for the test
    sessions = spark.createDataFrame([
        (1, 10, "A", None, T(2024, 2, 1), "c"), (2, 10, "B", None, T(2024, 2, 1), "c"),
        (3, 11, "C", None, T(2024, 1, 1), "c")], SCHEMAS["sessions"])
    logouts = spark.createDataFrame([
        (1, T(2024, 1, 10), "POST", "/core/auth/logout", "A", None),
        (2, T(2024, 1, 10), "POST", "/core/auth/logout", "C", None),
        (3, T(2024, 1, 10), "POST", "/core/auth/logout", "A", None)], SCHEMAS["request_log"])
    remaining, outcomes = ss.close_sessions(sessions, logouts)
    assert sorted(r.id for r in remaining.collect()) == [2, 3]
    assert {r.seq: r.outcome for r in outcomes.collect()} == {1: "ok", 2: "unauthenticated", 3: "ok"}


def test_approx_active_within_five_percent(spark, small_root):
    exact = {r.day: r for r in plans.daily_active_accounts(spark, small_root).collect()}
    approx = {r.day: r for r in plans.approx_daily_active_accounts(spark, small_root).collect()}
    assert set(exact) == set(approx)
    for day, e in exact.items():
        a = approx[day]
        assert a.requests == e.requests and a.guest_requests == e.guest_requests
        assert abs(a.active_accounts - e.active_accounts) <= 0.05 * e.active_accounts


def test_lateness_with_many_partitions_matches_single(spark, small_root):
    log = read_table(spark, small_root, "request_log")
    assert rows_of_spark(rq.lateness(log, 60, partitions=13)) == rows_of_spark(rq.lateness(log, 60, partitions=1))


def test_route_day_report_counts_authorized_rows(spark, small_root):
    import collections
    rows = rq.authorize(read_table(spark, small_root, "request_log"),
                        read_table(spark, small_root, "sessions")).collect()
    want = collections.Counter()
    guests = collections.Counter()
    for r in rows:
        key = (r.ts.date(), r.op, r.outcome)
        want[key] += 1
        guests[key] += 0 if r.authenticated else 1
    got = {(r.day, r.op, r.outcome): (r.requests, r.guests)
           for r in plans.requests_by_route_day(spark, small_root).collect()}
    assert got == {k: (want[k], guests[k]) for k in want}


def test_expiry_and_lateness_boundaries(spark):
    now = T(2024, 2, 1)
    # tokens are made up for the test
    sessions = spark.createDataFrame([
        (1, 1, "a", None, now, "c"), (2, 1, "b", None, T(2024, 2, 1, 0, 0, 0, 1), "c"),
        (3, 1, "c", None, T(2024, 1, 30, 1), "c")], SCHEMAS["sessions"])
    got = {r.id: r.age_days for r in ss.expired(sessions, "2024-02-01 00:00:00").collect()}
    assert got == {1: 0, 3: 1}
    log = spark.createDataFrame([
        (1, T(2024, 1, 10, 12, 0, 0), "GET", "/", None, None),
        (2, T(2024, 1, 10, 11, 59, 0), "GET", "/", None, None),
        (3, T(2024, 1, 10, 11, 58, 59), "GET", "/", None, None),
        (4, T(2024, 1, 10, 12, 5), "GET", "/", None, None)], SCHEMAS["request_log"])
    assert {r.seq: r.lag_seconds for r in rq.lateness(log, 60).collect()} == {3: 61}
