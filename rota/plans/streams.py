"""Streaming jobs run to the end of their input over a folder of tables.

Each function streams one feed file of ``root`` (read as a file stream),
runs until all available input is processed, and returns the final table.
Checkpoints and outputs go to a fresh folder under the shared checkpoint
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rota.sources.schemas import STORE_TABLES
from rota.sources.tables import read_table
from rota.streaming import common as S
from rota.streaming import jobs as J


def _run(spark, name, starter):
    S.use_rocksdb(spark)
    base = S.run_folder(spark, name)
    out, ckpt = f"{base}/out", f"{base}/checkpoint"
    query = starter(out, ckpt)
    try:
        query.awaitTermination()
    finally:
        S.release(query)
    return out, ckpt


def stream_item_state(spark: SparkSession, root: str) -> DataFrame:
    items = read_table(spark, root, "upkeep_items")
    out, _ = _run(spark, "item_state", lambda o, c: J.start_item_state(
        spark, S.feed_glob(root, "item_commands"), o, c))
    return J.item_state_result(spark, out, items)


def stream_item_creates(spark: SparkSession, root: str) -> DataFrame:
    accounts, items = read_table(spark, root, "accounts"), read_table(spark, root, "upkeep_items")
    out, _ = _run(spark, "item_creates", lambda o, c: J.start_item_creates(
        spark, S.feed_glob(root, "item_creates"), accounts, items, o, c))
    return J.item_creates_result(spark, out)


def stream_password_changes(spark: SparkSession, root: str) -> DataFrame:
    logins = read_table(spark, root, "email_password_logins")
    out, _ = _run(spark, "password_changes", lambda o, c: J.start_password_changes(
        spark, S.feed_glob(root, "password_changes"), o, c))
    return J.password_changes_result(spark, out, logins)


def stream_logouts(spark: SparkSession, root: str) -> DataFrame:
    sessions = read_table(spark, root, "sessions")
    out, _ = _run(spark, "logouts", lambda o, c: J.start_logouts(
        spark, S.feed_glob(root, "request_log"), sessions, o, c))
    return J.logouts_result(spark, out, sessions)


def stream_request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    sessions = read_table(spark, root, "sessions")
    out, _ = _run(spark, "request_outcomes", lambda o, c: J.start_request_outcomes(
        spark, S.feed_glob(root, "request_log"), sessions, o, c))
    return J.request_outcomes_result(spark, out)


def stream_login_sessions(spark: SparkSession, root: str) -> DataFrame:
    logins, sessions = read_table(spark, root, "email_password_logins"), read_table(spark, root, "sessions")
    out, _ = _run(spark, "login_sessions", lambda o, c: J.start_login_sessions(
        spark, S.feed_glob(root, "login_attempts"), logins, sessions, o, c))
    return J.login_sessions_result(spark, out)


def failed_login_windows(spark: SparkSession, root: str) -> DataFrame:
    logins = read_table(spark, root, "email_password_logins")
    out, ckpt = _run(spark, "failed_login_windows", lambda o, c: J.start_failed_login_windows(
        spark, S.feed_glob(root, "login_attempts"), logins, o, c))
    return J.failed_login_windows_result(spark, out, ckpt, logins)


def stream_visits(spark: SparkSession, root: str) -> DataFrame:
    """From each sign-in of ``replay_log`` to the last request made with its session."""
    out, _ = _run(spark, "visits", lambda o, c: J.start_visits(spark, S.feed_glob(root, "replay_log"), o, c))
    return J.visits_result(spark, out, {t: read_table(spark, root, t) for t in STORE_TABLES})
