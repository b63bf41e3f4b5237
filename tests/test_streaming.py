import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rota.operators import items as item_ops
from rota.operators import logins as login_ops
from rota.operators import replay as replay_ops
from rota.plans import accounts as account_plans
from rota.plans import items as item_plans
from rota.plans import requests as request_plans
from rota.plans import streams
from rota.sources.schemas import STORE_TABLES
from rota.sources.tables import read_table
from rota.streaming import jobs as J
from tests.oracle import rows_of_spark


def split_feed(root, name, folder, parts=4, late_copies=True, seed=5, in_arrival_order=False):
    """Write a feed as several files.

    By default rows are shuffled across files, so triggers see them out of
    order; ``in_arrival_order`` keeps contiguous seq ranges in order instead,
    which keeps event-time lateness as the feed delivers it.
    """
    df = pd.read_parquet(f"{root}/{name}.parquet", dtype_backend="pyarrow").sort_values("seq").reset_index(drop=True)
    rnd = random.Random(seed)
    idx = list(range(len(df)))
    os.makedirs(folder, exist_ok=True)
    if in_arrival_order:
        size = -(-len(idx) // parts)
        chunks = [idx[i * size:(i + 1) * size] for i in range(parts)]
    else:
        rnd.shuffle(idx)
        chunks = [idx[i::parts] for i in range(parts)]
    if late_copies and len(df) > 10:
        # repeat a few rows in a later file, as a redelivery would
        chunks[-1] = chunks[-1] + chunks[0][:5]
    for i, chunk in enumerate(chunks):
        df.iloc[chunk].to_parquet(f"{folder}/part-{i:03d}.parquet", index=False)
    return folder


def _paths(scratch):
    return f"{scratch}/out", f"{scratch}/checkpoint", f"{scratch}/feed"


def test_item_state_converges_to_replay(spark, small_root, scratch_dir):
    out, ckpt, feed = _paths(scratch_dir)
    split_feed(small_root, "item_commands", feed)
    items = read_table(spark, small_root, "upkeep_items")
    J.start_item_state(spark, feed, out, ckpt, max_files=1).awaitTermination()
    got = J.item_state_result(spark, out, items)
    stored = item_ops.distinct_rows(items)
    eff = item_ops.command_effects(stored, read_table(spark, small_root, "item_commands"))
    want = (eff.filter("matched")
            .select("id", "account_id", "cooldown_days", "deleted",
                    F.when(~F.col("deleted"), F.coalesce("new_due", "due")).alias("due")))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_item_state_restart_gives_same_result(spark, small_root, scratch_dir):
    out, ckpt, feed = _paths(scratch_dir)
    full = f"{scratch_dir}/all"
    split_feed(small_root, "item_commands", full, parts=4)
    os.makedirs(feed)
    items = read_table(spark, small_root, "upkeep_items")
    for name in sorted(os.listdir(full))[:2]:
        os.link(f"{full}/{name}", f"{feed}/{name}")
    J.start_item_state(spark, feed, out, ckpt, max_files=1).awaitTermination()
    for name in sorted(os.listdir(full))[2:]:
        os.link(f"{full}/{name}", f"{feed}/{name}")
    J.start_item_state(spark, feed, out, ckpt, max_files=1).awaitTermination()
    once_out, once_ckpt = f"{scratch_dir}/once/out", f"{scratch_dir}/once/ckpt"
    J.start_item_state(spark, full, once_out, once_ckpt).awaitTermination()
    assert rows_of_spark(J.item_state_result(spark, out, items)) == rows_of_spark(
        J.item_state_result(spark, once_out, items))


def test_item_creates_stream_matches_batch_except_ids(spark, small_root, scratch_dir):
    out, ckpt, feed = _paths(scratch_dir)
    split_feed(small_root, "item_creates", feed)
    accounts, items = read_table(spark, small_root, "accounts"), read_table(spark, small_root, "upkeep_items")
    J.start_item_creates(spark, feed, accounts, items, out, ckpt, max_files=1).awaitTermination()
    got = J.item_creates_result(spark, out).collect()
    want = item_plans.create_items(spark, small_root).collect()
    strip = lambda rows: sorted((r.seq, r.outcome, r.account_id, r.description, r.cooldown_days, r.due) for r in rows)
    assert strip(got) == strip(want)
    ids = [r.id for r in got if r.outcome == "ok"]
    assert len(ids) == len(set(ids))
    assert min(ids) > items.agg(F.max("id")).first()[0]
    assert all((r.id is None) == (r.outcome != "ok") for r in got)


def test_password_stream_matches_batch(spark, small_root, scratch_dir):
    out, ckpt, feed = _paths(scratch_dir)
    split_feed(small_root, "password_changes", feed)
    logins = read_table(spark, small_root, "email_password_logins")
    J.start_password_changes(spark, feed, out, ckpt, max_files=1).awaitTermination()
    new, _ = login_ops.change_passwords(logins.dropDuplicates(), read_table(spark, small_root, "password_changes"))
    assert rows_of_spark(J.password_changes_result(spark, out, logins)) == rows_of_spark(new)


def test_logout_stream_matches_batch(spark, small_root, scratch_dir):
    out, ckpt, feed = _paths(scratch_dir)
    split_feed(small_root, "request_log", feed)
    sessions = read_table(spark, small_root, "sessions")
    J.start_logouts(spark, feed, sessions, out, ckpt, max_files=1).awaitTermination()
    assert rows_of_spark(J.logouts_result(spark, out, sessions)) == rows_of_spark(
        request_plans.close_sessions(spark, small_root))


def test_request_outcome_stream_matches_batch(spark, small_root, scratch_dir):
    out, ckpt, feed = _paths(scratch_dir)
    split_feed(small_root, "request_log", feed)
    sessions = read_table(spark, small_root, "sessions")
    J.start_request_outcomes(spark, feed, sessions, out, ckpt, max_files=1).awaitTermination()
    assert rows_of_spark(J.request_outcomes_result(spark, out)) == rows_of_spark(
        request_plans.authorize_requests(spark, small_root))


def test_login_session_stream(spark, small_root, scratch_dir):
    out, ckpt, feed = _paths(scratch_dir)
    split_feed(small_root, "login_attempts", feed, late_copies=False)
    logins, sessions = (read_table(spark, small_root, "email_password_logins"),
                        read_table(spark, small_root, "sessions"))
    J.start_login_sessions(spark, feed, logins, sessions, out, ckpt, max_files=1).awaitTermination()
    got = J.login_sessions_result(spark, out).collect()
    want = account_plans.open_login_sessions(spark, small_root).collect()
    strip = lambda rows: sorted((r.seq, r.account_id, r.session_token, r.csrf_token, r.created_at, r.expires_at)
                                for r in rows)
    assert strip(got) == strip(want)
    ids = [r.id for r in got]
    assert len(set(ids)) == len(ids) and min(ids) > sessions.agg(F.max("id")).first()[0]


def test_failed_login_windows_equal_batch(spark, small_root, scratch_dir):
    out, ckpt, feed = _paths(scratch_dir)
    split_feed(small_root, "login_attempts", feed, late_copies=False, in_arrival_order=True)
    logins = read_table(spark, small_root, "email_password_logins")
    J.start_failed_login_windows(spark, feed, logins, out, ckpt, max_files=1).awaitTermination()
    got = J.failed_login_windows_result(spark, out, ckpt, logins)
    judged = login_ops.login_outcomes(read_table(spark, small_root, "login_attempts"), logins)
    want = (judged.filter(F.col("outcome") != "ok")
            .groupBy("email", F.window(F.col("ts").cast("timestamp"), "10 minutes").alias("w"))
            .count().filter("count >= 5")
            .select("email", F.col("w.start").cast("timestamp_ntz"), F.col("w.end").cast("timestamp_ntz"), "count"))
    assert rows_of_spark(got) == rows_of_spark(want)
    assert len(rows_of_spark(want)) > 0


@pytest.mark.parametrize("name", ["stream_item_state", "stream_password_changes", "failed_login_windows"])
def test_registered_streams_run_on_table_files(spark, small_root, name):
    assert getattr(streams, name)(spark, small_root).count() > 0


def _link_files(src, dst, names):
    os.makedirs(dst, exist_ok=True)
    for name in names:
        os.link(f"{src}/{name}", f"{dst}/{name}")


def test_item_creates_restart_keeps_ids_unique(spark, small_root, scratch_dir):
    out, ckpt, feed = _paths(scratch_dir)
    full = split_feed(small_root, "item_creates", f"{scratch_dir}/all", parts=4)
    names = sorted(os.listdir(full))
    accounts, items = read_table(spark, small_root, "accounts"), read_table(spark, small_root, "upkeep_items")
    _link_files(full, feed, names[:2])
    J.start_item_creates(spark, feed, accounts, items, out, ckpt, max_files=1).awaitTermination()
    first = {r.seq: r.id for r in J.item_creates_result(spark, out).collect()}
    _link_files(full, feed, names[2:])
    J.start_item_creates(spark, feed, accounts, items, out, ckpt, max_files=1).awaitTermination()
    got = J.item_creates_result(spark, out).collect()
    assert len(got) == len({r.seq for r in got}) == len(item_plans.create_items(spark, small_root).collect())
    ids = [r.id for r in got if r.id is not None]
    assert len(ids) == len(set(ids))
    assert all({r.seq: r.id for r in got}[s] == i for s, i in first.items())
    later = [r.id for r in got if r.seq not in first and r.id is not None]
    assert min(later) > max(i for i in first.values() if i is not None)


def test_request_outcomes_restart_neither_repeats_nor_loses(spark, small_root, scratch_dir):
    out, ckpt, feed = _paths(scratch_dir)
    full = split_feed(small_root, "request_log", f"{scratch_dir}/all", parts=3)
    names = sorted(os.listdir(full))
    sessions = read_table(spark, small_root, "sessions")
    _link_files(full, feed, names[:1])
    J.start_request_outcomes(spark, feed, sessions, out, ckpt, max_files=1).awaitTermination()
    _link_files(full, feed, names[1:])
    J.start_request_outcomes(spark, feed, sessions, out, ckpt, max_files=1).awaitTermination()
    assert rows_of_spark(J.request_outcomes_result(spark, out)) == rows_of_spark(
        request_plans.authorize_requests(spark, small_root))


def test_visits_do_not_depend_on_files_restarts_or_repeats(spark, small_root, scratch_dir):
    tables = {t: read_table(spark, small_root, t) for t in STORE_TABLES}
    log = read_table(spark, small_root, "replay_log")
    want = rows_of_spark(replay_ops.visits(tables, replay_ops.decoded_log(log)))
    out, ckpt, feed = _paths(scratch_dir)
    every = split_feed(small_root, "replay_log", f"{scratch_dir}/all")
    for names in (sorted(os.listdir(every))[:2], sorted(os.listdir(every))[2:]):
        _link_files(every, feed, names)  # the second start goes on from the checkpoint
        J.start_visits(spark, feed, out, ckpt, max_files=1).awaitTermination()
    assert rows_of_spark(J.visits_result(spark, out, tables)) == want
    _, outcomes = replay_ops.replay_log(tables, log)
    opened = outcomes.filter("op in ('login', 'bootstrap') and outcome = 'ok'").count()
    assert len(want) == opened > 0 and any(r[3] > 1 and r[6] for r in want)
