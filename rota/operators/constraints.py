"""Store constraints as data-quality jobs: column rules, keys, references, feed shapes.

The store declares NOT NULL columns, character limits, primary and unique keys
and references to accounts. Snapshots arrive without those checks, so these
jobs report violations and produce clean copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rota.functions import dates as D
from rota.functions import text as X
from rota.sources.schemas import (ACCOUNT_REFERENCES, LENGTH_LIMITS, NULLABLE, SCHEMAS,
                                  STORE_TABLES, UNIQUE_KEYS)

_VIOLATION = "struct<column_name:string,rule:string>"


def _union(frames):
    out = None
    for frame in frames:
        out = frame if out is None else out.unionByName(frame)
    return out


def column_violations(df: DataFrame, table: str) -> DataFrame:
    """``array<struct<column_name, rule>>`` column ``_violations`` for each row of ``table``."""
    checks = []
    for field in SCHEMAS[table].fields:
        c = F.col(field.name)
        if (table, field.name) not in NULLABLE:
            checks.append(F.when(c.isNull(), F.struct(F.lit(field.name).alias("column_name"),
                                                      F.lit("null_value").alias("rule"))))
        limit = LENGTH_LIMITS.get((table, field.name))
        if limit is not None:
            checks.append(F.when(X.too_long(c, limit), F.struct(F.lit(field.name).alias("column_name"),
                                                                 F.lit("too_long").alias("rule"))))
    arr = F.filter(F.array(*checks), lambda v: v.isNotNull()) if checks else F.array().cast(
        f"array<{_VIOLATION}>")
    return df.withColumn("_violations", arr)


def row_key(df: DataFrame, table: str):
    return F.col(SCHEMAS[table].fields[0].name).cast("string")


def check_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per distinct (table_name, row_key, column_name, rule) violation."""
    frames = []
    for t in STORE_TABLES:
        v = column_violations(tables[t], t)
        frames.append(v.select(F.lit(t).alias("table_name"), row_key(v, t).alias("row_key"),
                               F.explode("_violations").alias("v"))
                      .select("table_name", "row_key", "v.column_name", "v.rule"))
    return _union(frames).distinct()


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by more than one row, with row and distinct-row counts."""
    frames = []
    for t, key in UNIQUE_KEYS:
        df = tables[t]
        versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
        per_key = (versions.groupBy(F.col(key).cast("string").alias("key_value"))
                   .agg(F.sum("_c").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
                   .filter(F.col("rows") > 1))
        frames.append(per_key.select(F.lit(t).alias("table_name"), F.lit(key).alias("key_column"),
                                     "key_value", "rows", "distinct_rows"))
    return _union(frames)


def orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows whose account_id names no account, counted per table and account_id."""
    ids = tables["accounts"].select(F.col("id").alias("account_id")).distinct()
    frames = []
    for t in ACCOUNT_REFERENCES:
        # counted first, so that a busy account is one row in the join
        counts = tables[t].dropDuplicates().groupBy("account_id").agg(F.count(F.lit(1)).alias("rows"))
        frames.append(counts.join(ids, "account_id", "left_anti")
                      .select(F.lit(t).alias("table_name"), "account_id", "rows"))
    return _union(frames)


def ingest(tables: dict[str, DataFrame], settle: Callable[[DataFrame], DataFrame] = lambda rows: rows):
    """Split each store table into clean rows and quarantined rows.

    Returns ``(clean tables, quarantine, summary)``. Exact repeats collapse.
    A distinct row is quarantined for a column violation, for sharing a key
    with another distinct row (every sharer goes), or for naming an account
    that is not kept. Values whose excess over a limit is only spaces are cut,
    and keys are compared as they are after the cut.

    ``settle`` may store each table's judged rows. That pays if more than one of
    the results is used, as all of them read these rows.
    """
    distinct: dict[str, DataFrame] = {}
    for t in STORE_TABLES:
        cols = [f.name for f in SCHEMAS[t].fields]
        d = tables[t].groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
        d = column_violations(d, t).withColumn(
            "_reasons", F.transform("_violations", lambda v: F.concat(v["rule"], F.lit(":"), v["column_name"])))
        for tt, key in UNIQUE_KEYS:
            if tt != t:
                continue
            stored = X.fit(F.col(key), LENGTH_LIMITS[(t, key)]) if (t, key) in LENGTH_LIMITS else F.col(key)
            d = d.withColumn("_key", stored)
            shared = (d.groupBy("_key").agg(F.count(F.lit(1)).alias("_k")).filter(F.col("_k") > 1)
                      .select("_key", F.lit(f"duplicate_key:{key}").alias(f"_dup_{key}")))
            d = d.join(shared, "_key", "left").drop("_key").withColumn(
                "_reasons", F.when(F.col(f"_dup_{key}").isNotNull(),
                                   F.array_append("_reasons", F.col(f"_dup_{key}"))).otherwise(F.col("_reasons"))
            ).drop(f"_dup_{key}")
        distinct[t] = settle(d.drop("_violations")) if t == "accounts" else d.drop("_violations")
    kept_ids = (distinct["accounts"].filter(F.size("_reasons") == 0)
                .select(F.col("id").alias("account_id")).distinct().withColumn("_kept", F.lit(True)))
    for t in ACCOUNT_REFERENCES:
        d = distinct[t].join(kept_ids, "account_id", "left")
        distinct[t] = d.withColumn("_reasons", F.when(
            F.col("_kept").isNull(), F.array_append("_reasons", F.lit("orphan:account_id"))
        ).otherwise(F.col("_reasons"))).drop("_kept")
        distinct[t] = settle(distinct[t])
    clean, quarantine, summary = {}, [], []
    for t in STORE_TABLES:
        cols = [f.name for f in SCHEMAS[t].fields]
        d = distinct[t]
        fitted = [X.fit(F.col(c), LENGTH_LIMITS[(t, c)]).alias(c) if (t, c) in LENGTH_LIMITS else F.col(c)
                  for c in cols]
        clean[t] = d.filter(F.size("_reasons") == 0).select(*fitted)
        quarantine.append(d.filter(F.size("_reasons") > 0).select(
            F.lit(t).alias("table_name"), F.to_json(F.struct(*cols)).alias("row"),
            F.col("_reasons").alias("reasons")))
        summary.append(d.agg(
            F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows_read"),
            F.count_if(F.size("_reasons") == 0).alias("rows_kept"),
            F.count_if(F.size("_reasons") > 0).alias("rows_quarantined"),
        ).select(F.lit(t).alias("table_name"), "rows_read", "rows_kept", "rows_quarantined"))
    return clean, _union(quarantine), _union(summary)


FEED_TABLES = ("request_log", "item_creates", "item_commands", "login_attempts", "login_adds",
               "password_changes", "bootstrap_attempts")

# Feed columns whose nulls the applying job decides, not the shape check.
JOB_DECIDED_NULLS = {("item_creates", "title"), ("item_creates", "cooldown"),
                     ("item_commands", "due_date"), ("bootstrap_attempts", "configured_key")}


def repeated_deliveries(feeds: dict[str, DataFrame]) -> DataFrame:
    """Seqs that occur in more than one row, with copy count and whether the copies are identical."""
    frames = []
    for t in FEED_TABLES:
        df = feeds[t]
        # one hash per row instead of its texts goes through the shuffle; the hash itself skips nulls
        digest = F.xxhash64(*df.columns, *(F.col(c).isNull() for c in df.columns))
        per_seq = (df.select("seq", digest.alias("_row")).groupBy("seq")
                   .agg(F.count(F.lit(1)).alias("copies"), F.min("_row").alias("_low"), F.max("_row").alias("_high"))
                   .filter(F.col("copies") > 1))
        frames.append(per_seq.select(F.lit(t).alias("table_name"), "seq", "copies",
                                     (F.col("_low") == F.col("_high")).alias("identical")))
    return _union(frames)


def feed_problems(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per (table_name, seq, problem) for command rows no job can apply."""
    frames = []
    for t in ("item_creates", "item_commands", "password_changes", "bootstrap_attempts",
              "login_adds", "login_attempts"):
        df = feeds[t].dropDuplicates(["seq"])
        checks = [F.when(F.col(c).isNull(), F.lit("null_field")) for c in df.columns
                  if (t, c) not in JOB_DECIDED_NULLS]
        if t == "item_commands":
            op = F.col("op")
            checks += [
                F.when(op.isNotNull() & ~op.isin("complete", "reschedule", "delete"), F.lit("bad_op")),
                F.when((op == "reschedule") & F.col("due_date").isNull(), F.lit("missing_date")),
                F.when(op.isin("complete", "delete") & F.col("due_date").isNotNull(), F.lit("stray_date")),
            ]
        problems = F.array_distinct(F.filter(F.array(*checks), lambda p: p.isNotNull()))
        frames.append(df.select(F.lit(t).alias("table_name"), "seq", F.explode(problems).alias("problem")))
    return _union(frames)


def cooldown_values(creates: DataFrame) -> DataFrame:
    rows = creates.dropDuplicates(["seq"]).filter(F.col("cooldown").isNotNull())
    return rows.select("seq", "cooldown", D.strict_int(F.col("cooldown")).alias("value"))


def _check_columns_sql() -> str:
    parts = []
    for t in STORE_TABLES:
        key = SCHEMAS[t].fields[0].name
        for f in SCHEMAS[t].fields:
            if (t, f.name) not in NULLABLE:
                parts.append(f"SELECT '{t}', CAST({key} AS VARCHAR), '{f.name}', 'null_value' FROM {t} "
                             f"WHERE {f.name} IS NULL")
            limit = LENGTH_LIMITS.get((t, f.name))
            if limit:
                parts.append(f"SELECT '{t}', CAST({key} AS VARCHAR), '{f.name}', 'too_long' FROM {t} "
                             f"WHERE length({f.name}) > {limit} AND length(rtrim(substr({f.name}, {limit + 1}), ' ')) > 0")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL ".join(parts) + ")"


def _duplicate_keys_sql() -> str:
    parts = [f"""SELECT '{t}' AS table_name, '{k}' AS key_column, CAST({k} AS VARCHAR) AS key_value,
       count(*) AS rows, count(DISTINCT {t}) AS distinct_rows FROM {t} GROUP BY {k} HAVING count(*) > 1"""
             for t, k in UNIQUE_KEYS]
    return "\nUNION ALL ".join(parts)


def _orphan_rows_sql() -> str:
    parts = [f"""SELECT '{t}' AS table_name, account_id, count(*) AS rows FROM (SELECT DISTINCT * FROM {t})
       WHERE account_id NOT IN (SELECT id FROM accounts) GROUP BY account_id""" for t in ACCOUNT_REFERENCES]
    return "\nUNION ALL ".join(parts)


def _repeated_deliveries_sql() -> str:
    parts = [f"""SELECT '{t}' AS table_name, seq, count(*) AS copies, count(DISTINCT {t}) = 1 AS identical
       FROM {t} GROUP BY seq HAVING count(*) > 1""" for t in FEED_TABLES]
    return "\nUNION ALL ".join(parts)


def _validate_command_feeds_sql() -> str:
    parts = []
    for t in ("item_creates", "item_commands", "password_changes", "bootstrap_attempts",
              "login_adds", "login_attempts"):
        nullable = " OR ".join(f"{f.name} IS NULL" for f in SCHEMAS[t].fields
                               if (t, f.name) not in JOB_DECIDED_NULLS)
        parts.append(f"SELECT '{t}', seq, 'null_field' FROM {t} WHERE {nullable}")
    parts.append("SELECT 'item_commands', seq, 'bad_op' FROM item_commands "
                 "WHERE op NOT IN ('complete', 'reschedule', 'delete')")
    parts.append("SELECT 'item_commands', seq, 'missing_date' FROM item_commands "
                 "WHERE op = 'reschedule' AND due_date IS NULL")
    parts.append("SELECT 'item_commands', seq, 'stray_date' FROM item_commands "
                 "WHERE op IN ('complete', 'delete') AND due_date IS NOT NULL")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL ".join(parts) + ")"


CHECK_COLUMNS_SQL = _check_columns_sql()
DUPLICATE_KEYS_SQL = _duplicate_keys_sql()
ORPHAN_ROWS_SQL = _orphan_rows_sql()
REPEATED_DELIVERIES_SQL = _repeated_deliveries_sql()
VALIDATE_COMMAND_FEEDS_SQL = _validate_command_feeds_sql()

PARSE_COOLDOWNS_SQL = """
SELECT DISTINCT seq, cooldown, CASE WHEN regexp_full_match(cooldown, '[+-]?[0-9]+')
                               THEN TRY_CAST(cooldown AS INTEGER) END AS value
FROM item_creates WHERE cooldown IS NOT NULL"""
