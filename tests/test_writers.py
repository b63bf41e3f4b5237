"""Jobs that publish new snapshots write what the jobs that return rows report."""

import pytest

from rota.plans import accounts, items, replay, requests, store
from rota.sources.schemas import SCHEMAS
from rota.sources.tables import read_current, read_table
from tests.oracle import rows_of_spark

# Writer, job that returns the same rows, and the table that holds them.
REPORTED = [
    (store.run_validate_command_feeds, store.validate_command_feeds, "feed_quarantine"),
    (requests.run_close_sessions, requests.close_sessions, "sessions"),
    (accounts.run_add_logins, accounts.add_logins, "login_add_outcomes"),
    (accounts.run_change_passwords, accounts.change_passwords, "password_change_outcomes"),
    (accounts.run_register_accounts, accounts.register_accounts, "registration_outcomes"),
    (items.run_item_commands, items.item_command_outcomes, "item_command_outcomes"),
    (replay.run_apply_request_log, replay.apply_request_log, "request_outcomes"),
]


@pytest.mark.parametrize("write,job,table", REPORTED, ids=lambda x: getattr(x, "__name__", x))
def test_written_rows_equal_the_report(spark, odd_root, scratch_dir, write, job, table):
    paths = write(spark, odd_root, scratch_dir)
    want = rows_of_spark(job(spark, odd_root))
    assert want and rows_of_spark(spark.read.parquet(paths[table])) == want
    for name in paths.keys() & SCHEMAS.keys():
        assert read_current(spark, scratch_dir, name).columns == SCHEMAS[name].names


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_written_logins_hold_the_accepted_ones(spark, small_root, scratch_dir):
    stored, adds = (read_table(spark, small_root, t) for t in ("email_password_logins", "login_adds"))
    paths = accounts.run_add_logins(spark, small_root, scratch_dir)
    accepted = spark.read.parquet(paths["login_add_outcomes"]).filter("outcome = 'ok'")
    added = {(r.account_id, r.email.rstrip(" ")) for r in adds.join(accepted.select("seq"), "seq").collect()}
    new = rows(read_current(spark, scratch_dir, "email_password_logins")) - rows(stored)
    assert added and {(account, email.rstrip(" ")) for account, email, _ in new} == added


def test_written_sessions_hold_the_old_and_the_opened(spark, small_root, scratch_dir):
    stored = read_table(spark, small_root, "sessions")
    accounts.run_open_login_sessions(spark, small_root, scratch_dir)
    now = rows(read_current(spark, scratch_dir, "sessions").select(*stored.columns))
    opened = rows(accounts.open_login_sessions(spark, small_root).select(*stored.columns))
    assert opened and now == rows(stored) | opened


def test_written_tasks_follow_the_chosen_commands(spark, small_root, scratch_dir):
    items.run_item_commands(spark, small_root, scratch_dir, ("delete",))
    assert rows(read_current(spark, scratch_dir, "upkeep_items")) == rows(items.delete_items(spark, small_root))
