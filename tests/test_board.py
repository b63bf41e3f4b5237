import datetime as dt

import pytest
from pyspark.sql import functions as F

from rota.operators import board
from rota.plans import boards
from rota.sources.schemas import SCHEMAS
from tests.oracle import assert_matches_sql

D = dt.date


@pytest.mark.parametrize("name,sql", [
    ("due_board", board.DUE_BOARD_SQL),
    ("board_for_live_sessions", board.BOARD_FOR_LIVE_SESSIONS_SQL),
    ("due_counts_by_account", board.DUE_COUNTS_BY_ACCOUNT_SQL),
    ("due_calendar", board.DUE_CALENDAR_SQL),
    ("most_overdue_items", board.MOST_OVERDUE_ITEMS_SQL),
    ("daily_due_digest", board.DAILY_DUE_DIGEST_SQL),
    ("neglected_tasks", board.NEGLECTED_TASKS_SQL),
])
def test_reports_match_sql(spark, small_root, odd_root, name, sql):
    for root in (small_root, odd_root):
        assert_matches_sql(getattr(boards, name)(spark, root), root, sql)


def items_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["upkeep_items"])


def test_labels_sections_and_ties(spark):
    rows = [(1, 7, "a", 1, D(2024, 1, 13)), (2, 7, "b", 0, D(2024, 1, 14)),
            (3, 7, "c", -2, D(2024, 1, 15)), (4, 7, None, 5, D(2024, 1, 16)),
            (5, 7, "e", 5, D(2024, 1, 17)), (9, 8, "x", 3, D(2024, 1, 15)),
            (8, 8, "y", 3, D(2024, 1, 15)), (8, 8, "y", 3, D(2024, 1, 15))]
    got = {(r.account_id, r.id): r for r in board.due_board(items_df(spark, rows), "2024-01-15").collect()}
    assert len(got) == 7
    assert got[(7, 1)].due_label == "Due 2 days ago" and got[(7, 1)].section == "now"
    assert got[(7, 2)].due_label == "Due yesterday"
    assert got[(7, 3)].due_label == "Due today" and got[(7, 3)].cooldown_label == "Cooldown: -2 days"
    assert got[(7, 4)].due_label == "Due tomorrow" and not got[(7, 4)].can_complete
    assert got[(7, 5)].due_label == "Due in 2 days" and got[(7, 5)].position == 2
    assert got[(7, 1)].cooldown_label == "Cooldown: 1 days"
    assert got[(8, 8)].position == 1 and got[(8, 9)].position == 2


def plain_positions(rows, today):
    """Task ids with their place in their list, counted one account at a time."""
    order = lambda r: (r.due, r.id, r.description is not None, r.description or "", r.cooldown_days)  # nulls first
    lists = {}
    for r in set(rows):
        lists.setdefault((r.account_id, r.due <= today), []).append(r)
    return {(r.id, r.account_id, r.description, r.due, at) for tasks in lists.values()
            for at, r in enumerate(sorted(tasks, key=order), 1)}


def test_positions_match_a_plain_count(spark, small_root, odd_root):
    for root in (small_root, odd_root):
        items = boards.read_table(spark, root, "upkeep_items")
        got = {(r.id, r.account_id, r.description, r.due, r.position) for r in board.due_board(items, "2024-01-15").collect()}
        assert got == plain_positions(items.collect(), D(2024, 1, 15))


def test_quantiles_within_rank_tolerance(spark, odd_root):
    items = boards.read_table(spark, odd_root, "upkeep_items")
    got = boards.approx_overdue_quantiles(spark, odd_root).collect()[0]
    values = sorted(r[0] for r in board.distinct_items(items)
                    .filter(F.col("due") <= F.lit(D(2024, 1, 15)))
                    .select(F.datediff(F.lit(D(2024, 1, 15)), "due")).collect())
    n = len(values)
    assert got.n == n
    import math
    for q, v in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        target = math.ceil(q * n)
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert any(abs(r - target) <= 0.01 * n for r in ranks)


def test_most_overdue_skips_repeats_at_the_top(spark):
    # ten copies of the most overdue task take one rank
    rows = [(1, 7, "a", 1, D(2020, 1, 1))] * 10 + [(i, 7, "b", 1, D(2021, 1, i)) for i in range(2, 9)]
    got = board.most_overdue(items_df(spark, rows), "2024-01-15", limit=5).collect()
    assert [r.id for r in got] == [1, 2, 3, 4, 5] and [r.rank for r in got] == [1, 2, 3, 4, 5]


def test_numbering_does_not_depend_on_partitioning(spark, small_root):
    from rota.operators.ordering import number_rows
    log = boards.read_table(spark, small_root, "request_log").select("seq").dropDuplicates()
    one = {r.seq: r.n for r in number_rows(log, [F.col("seq")], "n", 100, partitions=1).collect()}
    many = {r.seq: r.n for r in number_rows(log, [F.col("seq")], "n", 100, partitions=17).collect()}
    assert one == many
    assert sorted(one.values()) == list(range(101, 101 + len(one)))
    assert [one[s] for s in sorted(one)] == sorted(one.values())


def test_calendar_keeps_empty_days(spark):
    got = board.due_calendar(items_df(spark, [(1, 7, "a", 1, D(2024, 1, 16)), (2, 8, "b", 1, D(2024, 3, 1))]),
                             "2024-01-15").collect()
    by_day = {r.day: (r.tasks, r.accounts) for r in got}
    assert len(by_day) == 30 and by_day[D(2024, 1, 16)] == (1, 1) and by_day[D(2024, 2, 14)] == (0, 0)
