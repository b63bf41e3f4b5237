import datetime as dt
import json

import pandas as pd
import pytest

from rota.operators import constraints as C
from rota.plans import store as plans
from rota.sources.schemas import SCHEMAS
from rota.sources.tables import read_current
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("name,sql", [
    ("check_columns", C.CHECK_COLUMNS_SQL),
    ("duplicate_keys", C.DUPLICATE_KEYS_SQL),
    ("orphan_rows", C.ORPHAN_ROWS_SQL),
    ("repeated_deliveries", C.REPEATED_DELIVERIES_SQL),
    ("validate_command_feeds", C.VALIDATE_COMMAND_FEEDS_SQL),
    ("parse_cooldowns", C.PARSE_COOLDOWNS_SQL),
])
def test_quality_jobs_match_sql(spark, small_root, odd_root, name, sql):
    for root in (small_root, odd_root):
        assert_matches_sql(getattr(plans, name)(spark, root), root, sql)


def test_strict_cooldown_parse(spark):
    texts = ["7", "+7", "007", "-3", "-0", "", " 7", "7\n", "1.5", "1e3", "2147483648", "-2147483648",
             "٣", "+", "2147483647"]
    df = spark.createDataFrame([(i, dt.datetime(2024, 1, 1), 1, "t", s) for i, s in enumerate(texts)],
                               SCHEMAS["item_creates"])
    got = {r.cooldown: r.value for r in C.cooldown_values(df).collect()}
    assert got == {"7": 7, "+7": 7, "007": 7, "-3": -3, "-0": 0, "": None, " 7": None, "7\n": None,
                   "1.5": None, "1e3": None, "2147483648": None, "-2147483648": -2147483648, "٣": None,
                   "+": None, "2147483647": 2147483647}


def test_length_limit_counts_code_points(spark):
    logins = spark.createDataFrame([
        (1, "é" * 255, "h"), (2, "x" * 256, "h"), (3, "y" * 255 + "  ", "h")], SCHEMAS["email_password_logins"])
    empty = {t: spark.createDataFrame([], SCHEMAS[t]) for t in SCHEMAS}
    tables = {**{t: empty[t] for t in ("accounts", "bootstrap_keys", "sessions", "upkeep_items")},
              "email_password_logins": logins}
    got = {(r.row_key, r.rule) for r in C.check_columns(tables).collect()}
    assert got == {("2", "too_long")}


def test_ingest_counts_and_written_tables(spark, odd_root, scratch_dir):
    summary = {r.table_name: r for r in plans.ingest_snapshot(spark, odd_root).collect()}
    for t in ("accounts", "bootstrap_keys", "email_password_logins", "sessions", "upkeep_items"):
        pdf = pd.read_parquet(f"{odd_root}/{t}.parquet")
        s = summary[t]
        assert s.rows_read == len(pdf)
        assert s.rows_kept + s.rows_quarantined == len(pdf.drop_duplicates())
    paths = plans.run_ingest_snapshot(spark, odd_root, scratch_dir)
    for t in ("accounts", "upkeep_items"):
        back = read_current(spark, scratch_dir, t)
        assert back.schema == SCHEMAS[t]
        assert back.count() == summary[t].rows_kept
    clean_logins = read_current(spark, scratch_dir, "email_password_logins")
    assert clean_logins.groupBy("email").count().filter("count > 1").count() == 0
    q = spark.read.parquet(paths["quarantine"]).limit(5).collect()
    assert all(json.loads(r.row) and r.reasons for r in q)


def test_ingest_quarantines_rows_of_quarantined_accounts(spark):
    t = dt.datetime(2024, 1, 1)
    tables = {name: spark.createDataFrame([], SCHEMAS[name]) for name in
              ("accounts", "bootstrap_keys", "email_password_logins", "sessions", "upkeep_items")}
    # account 2 is held by two different rows, so both go, and so do the tasks that name it
    tables["accounts"] = spark.createDataFrame([(1, t), (1, t), (2, t), (2, None)], SCHEMAS["accounts"])
    tables["upkeep_items"] = spark.createDataFrame(
        [(10, 1, "a", 1, dt.date(2024, 1, 2)), (11, 2, "b", 1, dt.date(2024, 1, 2)),
         (12, 1, "c" * 255 + "  ", 1, dt.date(2024, 1, 2))], SCHEMAS["upkeep_items"])
    clean, quarantine, summary = C.ingest(tables)
    got = {r.table_name: (r.rows_read, r.rows_kept, r.rows_quarantined) for r in summary.collect()}
    assert got["accounts"] == (4, 1, 2) and got["upkeep_items"] == (3, 2, 1)
    assert sorted(r.id for r in clean["upkeep_items"].collect()) == [10, 12]
    assert max(len(r.description) for r in clean["upkeep_items"].collect()) == 255
    reasons = {tuple(r.reasons) for r in quarantine.filter("table_name = 'upkeep_items'").collect()}
    assert reasons == {("orphan:account_id",)}
    dups = {(r.table_name, r.key_value): (r.rows, r.distinct_rows)
            for r in C.duplicate_keys(tables).collect()}
    assert dups[("accounts", "1")] == (2, 1) and dups[("accounts", "2")] == (2, 2)
