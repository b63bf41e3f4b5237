import datetime as dt
import hashlib
import hmac
import json
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from rota.operators import history, ordering
from rota.operators import requests as rq
from rota.operators import sessions as ss
from rota.operators.accounts import ACCOUNT_RETENTION_SQL, REMOVE_UNREACHABLE_ACCOUNTS_SQL, remove_unreachable
from rota.plans import accounts, items
from rota.plans import history as plans
from rota.plans import requests as request_plans
from rota.sources.schemas import SCHEMAS, STORE_TABLES
from rota.sources.tables import read_current, read_table
from tests.oracle import assert_matches_sql, rows_of_spark

T, D = dt.datetime, dt.date


@pytest.mark.parametrize("job,sql", [
    (plans.task_change_history, history.TASK_CHANGE_HISTORY_SQL),
    (plans.backlog_by_day, history.BACKLOG_BY_DAY_SQL),
    (plans.workload_forecast, history.WORKLOAD_FORECAST_SQL),
    (request_plans.session_expiry_report, ss.SESSION_EXPIRY_REPORT_SQL),
    (accounts.account_retention, ACCOUNT_RETENTION_SQL),
    (accounts.remove_unreachable_accounts, REMOVE_UNREACHABLE_ACCOUNTS_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_reports_match_sql(spark, small_root, odd_root, job, sql):
    for root in (small_root, odd_root):
        assert_matches_sql(job(spark, root), root, sql)


def test_last_change_is_the_replayed_due_day(spark, small_root):
    last = {}
    for r in sorted(plans.task_change_history(spark, small_root).collect(), key=lambda r: r.seq):
        last[(r.id, r.account_id, r.description, r.cooldown_days)] = r.due_after
    replayed = {tuple(r)[:4]: r.due for r in items.replay_item_commands(spark, small_root).collect()}
    assert last and all(replayed.get(key) == due for key, due in last.items())


def test_running_total_and_previous_row_across_partitions(spark):
    rows = spark.range(500).selectExpr("id % 3 as k", "id", "cast(id % 7 as int) as v").repartition(9)
    order = [rows["k"], rows["id"]]
    want, total, before = {}, 0, None
    for k, i, v in sorted((i % 3, i, i % 7) for i in range(500)):
        total += v
        want[i] = (total, before)
        before = (i, v)
    sums = {r.id: r.total for r in ordering.running_total(rows, order, "v", "total").collect()}
    last = {r.id: r.last and tuple(r.last) for r in ordering.with_previous(rows, order, ["id", "v"], "last").collect()}
    assert {i: (sums[i], last[i]) for i in sums} == want


def test_snapshot_changes(spark, small_root, scratch_dir):
    day = D(2024, 1, 1)
    old = spark.createDataFrame([(1, 1, "same", 1, day), (1, 1, "same", 1, day), (2, 1, "a", 1, day), (3, 1, None, 1, day),
                                 (4, 1, "x", 1, day), (4, 1, "y", 1, day), (6, 1, None, 1, day)], SCHEMAS["upkeep_items"])
    new = spark.createDataFrame([(1, 1, "same", 1, day), (2, 1, "a ", 2, day), (4, 1, "z", 1, day), (5, 1, "n", 1, day),
                                 (6, 1, None, 1, day)], SCHEMAS["upkeep_items"])
    got = {(r.id, r.change, tuple(r.fields), r.before and r.before.description, r.after and r.after.description)
           for r in history.snapshot_changes(old, new).collect()}
    assert got == {(2, "changed", ("description", "cooldown_days"), "a", "a "), (3, "removed", (), None, None),
                   (4, "removed", (), "x", None), (4, "removed", (), "y", None), (4, "added", (), None, "z"),
                   (5, "added", (), None, "n")}
    assert history.snapshot_changes(old, old).count() == 0
    # the old rows without every "before", and with every "after", are the new ones
    stored = {tuple(r) for r in read_table(spark, small_root, "upkeep_items").collect()}
    after = {tuple(r) for r in items.end_of_day_tables(spark, small_root)[0].collect()}
    changes = plans.task_snapshot_changes(spark, small_root).collect()
    gone, come = ({(r.id, *r[side]) for r in changes if r[side]} for side in ("before", "after"))
    assert (stored - gone) | come == after and changes
    assert set(plans.run_snapshot_changes(old, new, scratch_dir)) == {"upkeep_item_changes"}


def plain_peaks(rows):
    """Live sessions and accounts at every instant at which anything changes."""
    days = {t.date() for r in rows for t in (r.created_at, r.expires_at) if t}
    out = {}
    for day in days:
        midnight = T.combine(day, dt.time())
        times = sorted({midnight} | {t for r in rows for t in (r.created_at, r.expires_at) if t and t.date() == day})
        near = [r for r in rows if r.expires_at >= midnight and (r.created_at is None or r.created_at.date() <= day)]
        live = [[r for r in near if (r.created_at is None or r.created_at <= t) and t < r.expires_at] for t in times]
        most = max(map(len, live))
        out[day] = (most, times[[len(x) for x in live].index(most)], max(len({r.account_id for r in x}) for x in live))
    return out


def test_daily_peaks_match_every_instant(spark, odd_root):
    made_up = spark.createDataFrame([
        (1, 1, "a", T(2024, 1, 1, 8), T(2024, 1, 2, 8), "c"), (2, 1, "b", T(2024, 1, 2, 8), T(2024, 1, 2, 9), "c"),
        (3, 2, "b", None, T(2024, 1, 4), "c"), (4, 3, "b", T(2024, 1, 6), T(2024, 1, 5), "c"),
        (5, 2, "b", T(2024, 1, 3), T(2024, 1, 4), "c")], SCHEMAS["sessions"])
    for sessions in (made_up, read_table(spark, odd_root, "sessions")):
        got = {r.day: (r.peak_sessions, r.peak_at, r.peak_accounts) for r in ss.daily_peaks(sessions).collect()}
        assert got == plain_peaks(sessions.collect())


def test_account_export_holds_all_rows_and_no_secret(spark, odd_root, scratch_dir):
    tables = {t: read_table(spark, odd_root, t).collect() for t in STORE_TABLES}
    own = {t: defaultdict(list) for t in STORE_TABLES}
    for t in STORE_TABLES[1:]:
        for r in tables[t]:
            own[t][r.account_id].append(r)

    def nulls_first(values):
        return sorted(values, key=lambda v: [(x is not None, x if x is not None else 0) for x in v])

    got = accounts.account_export(spark, odd_root).collect()
    assert Counter(r.account_id for r in got) == Counter({r.id for r in tables["accounts"]})
    for r in got:
        assert r.emails == sorted({x.email for x in own["email_password_logins"][r.account_id]}, key=str.encode)
        rows = nulls_first({(x.id, x.due, x.description and x.description.encode(), x.cooldown_days) for x in own["upkeep_items"][r.account_id]})
        assert [(t.id, t.due, t.description and t.description.encode(), t.cooldown_days) for t in r.tasks] == rows
        assert [tuple(s) for s in r.sessions] == nulls_first(
            (s.id, s.created_at, s.expires_at) for s in own["sessions"][r.account_id])
        assert [(k,) for k in r.keys_used_at] == nulls_first((k.consumed_at,) for k in own["bootstrap_keys"][r.account_id])
    text = "".join(p.read_text() for p in Path(accounts.run_account_export(spark, odd_root, scratch_dir)).glob("*.json"))
    assert sorted(json.loads(line)["account_id"] for line in text.splitlines()) == sorted(r.account_id for r in got)
    secrets = {x[c] for t, c in (("email_password_logins", "password_hash"), ("sessions", "session_token"),
                                 ("sessions", "csrf_token")) for x in tables[t]}
    assert not any(s in text for s in list(secrets)[:500])


def test_wider_csrf_check(spark, small_root):
    """Made-up requests: each op sent with the right, a wrong, no and a repeated token."""
    sessions = spark.createDataFrame([(1, 1, "s", None, T(2024, 2, 1), "c+d")], SCHEMAS["sessions"])
    bodies = ["csrf_token=c%2Bd", "csrf_token=c+d", None, "csrf_token=c%2Bd&csrf_token=c%2Bd"]
    log = spark.createDataFrame([(i, T(2024, 1, 5), "POST", path, "s", body) for i, (path, body) in enumerate(
        (p, b) for p in ("/core/upkeep/complete/1", "/core/auth/logout", "/nothing") for b in bodies)], SCHEMAS["request_log"])
    got = [tuple(r) for r in rq.csrf_widening(rq.authorize(log, sessions), ("complete",)).collect()]
    assert got == [(D(2024, 1, 5), "complete", 4, 2, 1)]
    assert Counter(r.outcome for r in rq.authorize(log, sessions, guarded=("complete", "logout")).collect()) == {
        "ok": 2, "csrf_mismatch": 2, "bad_form": 4, "not_found": 4}
    for day, op, accepted, missing, wrong in rows_of_spark(request_plans.csrf_widening_impact(spark, small_root)):
        assert accepted >= missing + wrong and (op not in rq.CSRF_OPS or missing == wrong == 0)


def test_removing_unreachable_accounts_twice_removes_nothing_more(spark, small_root, scratch_dir):
    now = "2024-02-01 00:00:00"
    assert accounts.remove_unreachable_accounts(spark, small_root).count() > 0
    accounts.run_remove_unreachable_accounts(spark, small_root, scratch_dir, now)
    tables = {t: read_table(spark, small_root, t) for t in STORE_TABLES}
    tables |= {t: read_current(spark, scratch_dir, t) for t in ("accounts", "sessions", "upkeep_items")}
    assert remove_unreachable(tables, now)[1].filter("tasks + sessions > 0 or account_removed").count() == 0


def test_shareable_log_links_requests_and_hides_text(spark, scratch_dir):
    """Made-up requests with made-up secrets."""
    log = spark.createDataFrame([
        (1, T(2024, 1, 5), "POST", "/core/upkeep/complete/7?x=hidden", "token-1", "csrf_token=hidden&&hidden=1&title"),
        (2, T(2024, 1, 5), "GET", "/hidden", "token-1", None), (3, T(2024, 1, 5), "GET", "/", None, "=hidden&tit%6Ce=x"),
        (3, T(2024, 1, 5), "GET", "/", None, "=hidden&tit%6Ce=x")], SCHEMAS["request_log"])
    for secret in (b"s", b"long" * 40):
        rows = {r.seq: r for r in rq.shareable(log, secret).collect()}
        assert rows[1].client == rows[2].client == hmac.new(secret, b"token-1", hashlib.sha256).hexdigest()
        assert rows[3].client is None and len(rows) == 3
        assert (rows[1].op, rows[1].item_id, rows[1].fields) == ("complete", 7, ["csrf_token", "other", "title"])
        assert (rows[2].problem, rows[2].fields, rows[3].fields) == ("not_found", [], ["other", "title"])
        assert "hidden" not in str(rows) and "token-1" not in str(rows)
