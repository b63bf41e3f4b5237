"""Physical plans stay JVM-side and never pair every row with every row."""

import pytest

from rota.plans import accounts, boards, history, items, replay, requests, store

BATCH_JOBS = [
    boards.due_board, boards.board_for_live_sessions, boards.due_counts_by_account, boards.due_calendar,
    boards.most_overdue_items, boards.daily_due_digest, boards.neglected_tasks,
    boards.approx_overdue_quantiles, items.create_items, items.replay_item_commands,
    items.item_command_outcomes, items.foreign_item_commands, items.touched_account_boards,
    items.end_of_day_board, requests.decode_requests, requests.authorize_requests,
    requests.requests_by_route_day, requests.top_request_tokens, requests.daily_active_accounts,
    requests.request_lateness, requests.close_sessions, accounts.login_methods, accounts.add_logins,
    accounts.change_passwords, accounts.bootstrap_accounts, accounts.register_accounts,
    accounts.email_case_collisions, accounts.account_summary, accounts.open_login_sessions,
    store.check_columns, store.duplicate_keys, store.orphan_rows, store.ingest_snapshot,
    store.repeated_deliveries, store.validate_command_feeds, replay.apply_request_log,
    replay.apply_request_log_outcomes, history.task_change_history, history.backlog_by_day, history.workload_forecast,
    history.task_snapshot_changes, requests.session_expiry_report, requests.peak_live_sessions_by_day,
    requests.csrf_widening_impact, accounts.account_export,
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "PythonUDF")


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda f: f.__name__)
def test_plan_has_no_python_or_cartesian_step(spark, odd_root, job):
    plan = job(spark, odd_root)._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, word


def test_board_pushes_filters_and_prunes_columns(spark, odd_root):
    plan = boards.due_calendar(spark, odd_root)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(due), GreaterThan(due," in plan
    assert "ReadSchema: struct<id:bigint,account_id:bigint,description:string,cooldown_days:int,due:date>" in plan
    plan = boards.due_counts_by_account(spark, odd_root)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") <= 2


def _children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _unpartitioned_windows(node, found):
    name = node.nodeName()
    if name == "Window" and node.partitionSpec().isEmpty():
        found.append(node)
    for child in _children(node):
        _unpartitioned_windows(child, found)
    return found


BOUNDED_INPUTS = ("TakeOrderedAndProject", "LocalTableScan", "GlobalLimit", "_rk_part")


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda f: f.__name__)
def test_windows_without_partition_key_see_bounded_input(spark, odd_root, job):
    """A window with no partition key runs in one task: only over a top-k, a driver-side list or
    a per-partition offset table."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = job(spark, odd_root)._jdf.queryExecution().executedPlan()
        for window in _unpartitioned_windows(plan, []):
            text = window.treeString()
            assert any(marker in text for marker in BOUNDED_INPUTS), text[:400]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
