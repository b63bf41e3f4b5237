"""Replay of raw request logs against the five store tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rota.operators import items as item_ops
from rota.operators import replay
from rota.operators.ordering import number_rows
from rota.operators.requests import route
from rota.sources.schemas import SCHEMAS, STORE_TABLES
from rota.sources.tables import read_table, write_and_publish

NEEDS_SECRETS = ("login", "add_login", "change_password", "bootstrap")


def _tables(spark, root):
    return {t: read_table(spark, root, t) for t in STORE_TABLES}


def apply_request_log_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """One outcome per distinct request of ``replay_log``, each applied to the store as earlier ones left it."""
    _, outcomes = replay.replay_log(_tables(spark, root), read_table(spark, root, "replay_log"))
    return outcomes


def run_replay_log(spark: SparkSession, root: str, out_base: str, version: str | None = None):
    """Apply ``replay_log``, write the five new store tables and the outcomes, then publish them together."""
    new, outcomes = replay.replay_log(_tables(spark, root), read_table(spark, root, "replay_log"))
    return write_and_publish(spark, out_base, {**new, "request_outcomes": outcomes}, version)


def replay_plain_log(tables: dict[str, DataFrame], log: DataFrame, last_id: int | None = None):
    """:func:`rota.operators.replay.replay_log` for a log without verdicts, hashes, keys and new ids.

    New tasks get ids after ``last_id``, or after the highest stored one, in
    ``seq`` order; refused ones leave gaps. Requests that need what the log
    doesn't hold (logins, password changes, one-time keys) change nothing and
    are ``not_applied``, if nothing else refuses them.
    """
    if last_id is None:
        last_id = F.coalesce(tables["upkeep_items"].select(F.max("id")).scalar(), F.lit(0))
    op, _ = route(F.col("method"), F.col("path"))
    create = F.coalesce(op == "create", F.lit(False))
    creates = log.filter(create)
    ids = number_rows(creates.select("seq").distinct(), [F.col("seq")], "new_item_id", last_id)
    log = creates.join(ids, "seq", "left").unionByName(log.filter(~create), allowMissingColumns=True)
    missing = {f.name: F.lit(None).cast(f.dataType) for f in SCHEMAS["replay_log"].fields
               if f.name not in (*log.columns, "new_item_id")}
    new, outcomes = replay.replay_log(tables, log.withColumns(missing))
    before_handler = ("not_found", "unauthenticated", "bad_path", "bad_form", "csrf_mismatch")
    return new, outcomes.withColumn("outcome", F.when(
        F.col("op").isin(*NEEDS_SECRETS) & ~F.col("outcome").isin(*before_handler), "not_applied").otherwise(F.col("outcome")))


def apply_request_log(spark: SparkSession, root: str) -> DataFrame:
    """One outcome per distinct logged request after replaying the log."""
    _, outcomes = replay_plain_log(_tables(spark, root), read_table(spark, root, "request_log"))
    return outcomes


def run_apply_request_log(spark: SparkSession, root: str, out_base: str, version: str | None = None,
                          last_id: int | None = None):
    """Write the five new store snapshots and the outcomes, then publish them together.

    ``last_item_id`` (last_id) is published as well; pass it to the next run, so that
    no id returns after its task is deleted.
    """
    stored = _tables(spark, root)
    new_tables, outcomes = replay_plain_log(stored, read_table(spark, root, "request_log"), last_id)
    last = item_ops.last_item_id(stored["upkeep_items"], new_tables["upkeep_items"], last_id)
    return write_and_publish(spark, out_base, {**new_tables, "request_outcomes": outcomes, "last_item_id": last}, version)
