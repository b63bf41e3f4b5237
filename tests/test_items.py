import datetime as dt

import pytest
from pyspark.sql import functions as F

from rota.operators import items
from rota.plans import items as plans
from rota.sources.schemas import SCHEMAS
from rota.sources.tables import read_current
from tests.oracle import _key, assert_matches_sql, rows_of_spark

D = dt.date
T = dt.datetime


@pytest.mark.parametrize("name,sql", [
    ("replay_item_commands", items.REPLAY_ITEM_COMMANDS_SQL),
    ("complete_items", items.COMPLETE_ITEMS_SQL),
    ("reschedule_items", items.RESCHEDULE_ITEMS_SQL),
    ("delete_items", items.DELETE_ITEMS_SQL),
    ("item_command_outcomes", items.ITEM_COMMAND_OUTCOMES_SQL),
    ("create_items", items.CREATE_ITEMS_SQL),
    ("foreign_item_commands", items.FOREIGN_ITEM_COMMANDS_SQL),
    ("touched_account_boards", items.TOUCHED_ACCOUNT_BOARDS_SQL),
    ("end_of_day_board", items.END_OF_DAY_BOARD_SQL),
    ("command_activity_by_account", items.COMMAND_ACTIVITY_BY_ACCOUNT_SQL),
])
def test_item_jobs_match_sql(spark, small_root, odd_root, name, sql):
    for root in (small_root, odd_root):
        assert_matches_sql(getattr(plans, name)(spark, root), root, sql)


def _items(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["upkeep_items"])


def _cmds(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["item_commands"])


def sequential_replay(item_rows, cmd_rows):
    """Plain one-command-at-a-time model of the replay rules."""
    state = {r: r[4] for r in set(item_rows)}
    gone = set()
    for seq, ts, iid, acct, op, due_date in sorted(set(cmd_rows)):
        for r in state:
            if r[0] != iid or r[1] != acct or r in gone:
                continue
            if op == "delete":
                gone.add(r)
            elif op == "reschedule" and due_date is not None:
                state[r] = due_date
            elif op == "complete":
                try:
                    state[r] = ts.date() + dt.timedelta(days=r[3])
                except OverflowError:
                    pass
    return sorted(((r[0], r[1], r[2], r[3], d) for r, d in state.items() if r not in gone), key=_key)


def test_replay_edge_cases(spark):
    item_rows = [(1, 10, "a", 7, D(2023, 12, 1)), (2, 10, "b", 7, D(2024, 6, 1)),
                 (3, 10, "c", 7, D(2024, 1, 1)), (4, 10, "d", 7, D(2024, 1, 1)),
                 (5, 10, "e", 7, D(2024, 1, 1)), (6, 11, "f", 2147483647, D(2024, 1, 1)),
                 (6, 11, "f", 2147483647, D(2024, 1, 1)), (7, 12, None, 3, D(2024, 1, 2))]
    ts = T(2024, 1, 15, 9)
    cmd_rows = [
        (1, ts, 1, 10, "complete", None),               # restarts from the command day
        (2, ts, 2, 10, "complete", None),               # moves an early-due task earlier
        (3, ts, 3, 10, "reschedule", D(2020, 1, 1)),    # reschedule then complete: completion wins
        (4, ts, 3, 10, "complete", None),
        (5, ts, 4, 10, "complete", None),               # complete then reschedule: new date wins
        (6, ts, 4, 10, "reschedule", D(2020, 1, 1)),
        (7, ts, 5, 10, "delete", None),                 # delete then complete: stays deleted
        (8, ts, 5, 10, "complete", None),
        (9, ts, 1, 99, "delete", None),                 # a stranger's delete is a no-op
        (10, ts, 6, 11, "complete", None),              # out of range: void
        (11, ts, 7, 12, "reschedule", None),            # no date: invalid
        (12, ts, 7, 12, "Complete", None),              # unknown op
        (12, ts, 7, 12, "Complete", None),
    ]
    got = rows_of_spark(items.apply_commands(_items(spark, item_rows), _cmds(spark, cmd_rows)))
    assert got == sequential_replay(item_rows, cmd_rows)
    by_id = {r[0]: r[4] for r in got}
    assert by_id[1] == D(2024, 1, 22) and by_id[2] == D(2024, 1, 22)
    assert by_id[3] == D(2024, 1, 22) and by_id[4] == D(2020, 1, 1) and 5 not in by_id
    outcomes = {r.seq: r.outcome for r in items.command_outcomes(
        _items(spark, item_rows), _cmds(spark, cmd_rows)).collect()}
    assert outcomes[8] == "no_match" and outcomes[9] == "no_match"
    assert outcomes[10] == "date_out_of_range" and outcomes[11] == "bad_date"
    assert outcomes[12] == "bad_op" and outcomes[1] == "ok"


def test_replay_equals_sequential_model_on_random_batches(spark):
    import random
    rnd = random.Random(7)
    item_rows = [(i, rnd.choice([1, 2]), "t", rnd.choice([-3, 0, 5, 2147483000]), D(2024, 1, rnd.randint(1, 28)))
                 for i in range(6)]
    cmd_rows = []
    for seq in rnd.sample(range(1000), 60):
        op = rnd.choice(["complete", "reschedule", "delete", "complete", "x"])
        due = D(2019, 5, rnd.randint(1, 28)) if op == "reschedule" and rnd.random() < 0.8 else None
        cmd_rows.append((seq, T(2024, 1, rnd.randint(1, 31), 3), rnd.randint(0, 6),
                         rnd.choice([1, 2]), op, due))
    got = rows_of_spark(items.apply_commands(_items(spark, item_rows), _cmds(spark, cmd_rows)))
    assert got == sequential_replay(item_rows, cmd_rows)


def test_create_rules(spark):
    accounts = spark.createDataFrame([(1, None)], SCHEMAS["accounts"])
    stored = _items(spark, [(41, 1, "x", 1, D(2024, 1, 1))])
    ts = T(2024, 1, 15, 10)
    creates = spark.createDataFrame([
        (1, ts, 1, "a", "45"), (2, ts, 1, "b", "0"), (3, ts, 1, "", "1"), (4, ts, 1, "c", " 7"),
        (5, ts, 1, "d", "+7"), (6, ts, 1, "e", "007"), (7, ts, 1, "f", "1.5"), (8, ts, 1, "g", "2147483648"),
        (9, ts, 1, "x" * 256, "1"), (10, ts, 1, "é" * 255 + "  ", "1"), (11, ts, 2, "h", "1"),
        (12, ts, 1, None, "1"), (13, ts, 1, "i", "2147483647"), (14, ts, 1, "j", "7\n"), (14, ts, 1, "j", "7\n"),
    ], SCHEMAS["item_creates"])
    got = {r.seq: r for r in items.create_items(stored, accounts, creates).collect()}
    assert len(got) == 14
    assert got[1].due == D(2024, 2, 29) and got[1].id == 42
    assert got[2].due == D(2024, 1, 15) and got[3].outcome == "ok"
    assert got[4].outcome == "bad_cooldown" and got[5].cooldown_days == 7 and got[6].cooldown_days == 7
    assert got[7].outcome == "bad_cooldown" and got[8].outcome == "bad_cooldown"
    assert got[9].outcome == "too_long" and got[10].outcome == "ok" and len(got[10].description) == 255
    assert got[11].outcome == "unknown_account" and got[12].outcome == "bad_form"
    assert got[13].outcome == "date_out_of_range" and got[14].outcome == "bad_cooldown"
    ids = [got[s].id for s in sorted(got) if got[s].outcome == "ok"]
    assert ids == list(range(42, 42 + len(ids)))


def test_end_of_day_publishes_and_reruns_identically(spark, small_root, scratch_dir):
    first = plans.run_end_of_day(spark, small_root, scratch_dir)
    second = plans.run_end_of_day(spark, small_root, scratch_dir)
    assert first["upkeep_items"] != second["upkeep_items"]
    a = spark.read.parquet(first["upkeep_items"])
    b = read_current(spark, scratch_dir, "upkeep_items")
    assert sorted(a.collect()) == sorted(b.collect())
    new, created, _ = plans.end_of_day_tables(spark, small_root)
    assert a.count() == new.count()
    assert a.select("id").distinct().count() >= created.filter(F.col("outcome") == "ok").count()


def test_create_ids_carry_forward(spark, small_root, scratch_dir):
    paths, last = plans.run_create_items(spark, small_root, scratch_dir, last_id=10**12)
    ids = [r.id for r in spark.read.parquet(paths["item_create_outcomes"]).filter("outcome = 'ok'").collect()]
    assert min(ids) == 10**12 + 1 and last == max(ids)


def test_ids_do_not_return_after_the_newest_task_is_deleted(spark, small_root, scratch_dir):
    used = spark.read.parquet(plans.run_end_of_day(spark, small_root, scratch_dir)["last_item_id"]).first().last_id
    # The stored table no longer holds any task of the first run.
    paths = plans.run_end_of_day(spark, small_root, scratch_dir, last_id=used)
    created = spark.read.parquet(paths["item_create_outcomes"]).filter("outcome = 'ok'")
    assert created.agg({"id": "min"}).first()[0] == used + 1
    assert spark.read.parquet(paths["last_item_id"]).first().last_id == used + created.count()
