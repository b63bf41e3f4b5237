"""Request-log and session jobs over a folder of tables."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rota.operators import requests as rq
from rota.operators.requests import logout_requests
from rota.operators import sessions as ss
from rota.sources.tables import new_version, read_table, write_and_publish

LIVE_AT = "2024-01-15 12:00:00"
ARCHIVE_AT = "2024-02-01 00:00:00"
WIDER_GUARD = (*rq.CSRF_OPS, "complete", "reschedule", "delete", "logout")


def _log_and_sessions(spark, root):
    return read_table(spark, root, "request_log"), read_table(spark, root, "sessions")


def decode_requests(spark: SparkSession, root: str) -> DataFrame:
    return rq.decode(read_table(spark, root, "request_log")).select(*rq.DECODED_COLUMNS)


def parse_due_dates(spark: SparkSession, root: str) -> DataFrame:
    return rq.due_date_texts(read_table(spark, root, "request_log"))


def resolve_request_identity(spark: SparkSession, root: str) -> DataFrame:
    return ss.resolve_identity(*_log_and_sessions(spark, root))


def authorize_requests(spark: SparkSession, root: str) -> DataFrame:
    return rq.authorize(*_log_and_sessions(spark, root)).select(
        "seq", "op", "authenticated", "account_id", "outcome")


def requests_by_route_day(spark: SparkSession, root: str) -> DataFrame:
    return rq.traffic_by_day(rq.authorize(*_log_and_sessions(spark, root)))


def top_request_tokens(spark: SparkSession, root: str) -> DataFrame:
    return rq.top_tokens(*_log_and_sessions(spark, root), limit=20)


def daily_active_accounts(spark: SparkSession, root: str) -> DataFrame:
    return rq.daily_active(*_log_and_sessions(spark, root))


def approx_daily_active_accounts(spark: SparkSession, root: str) -> DataFrame:
    return rq.daily_active(*_log_and_sessions(spark, root), approximate=True)


def request_lateness(spark: SparkSession, root: str) -> DataFrame:
    return rq.lateness(read_table(spark, root, "request_log"), 60)


def close_sessions(spark: SparkSession, root: str) -> DataFrame:
    log, sessions = _log_and_sessions(spark, root)
    remaining, _ = ss.close_sessions(sessions, logout_requests(log))
    return remaining


def run_close_sessions(spark: SparkSession, root: str, out_base: str, version: str | None = None):
    """Apply the logged logouts and publish the new session table with per-logout outcomes."""
    log, sessions = _log_and_sessions(spark, root)
    remaining, outcomes = ss.close_sessions(sessions, logout_requests(log))
    return write_and_publish(spark, out_base, {"sessions": remaining, "logout_outcomes": outcomes},
                             version)


def live_sessions_at(spark: SparkSession, root: str, now: str = LIVE_AT) -> DataFrame:
    return ss.live_counts(read_table(spark, root, "sessions"), now)


def duplicate_session_tokens(spark: SparkSession, root: str) -> DataFrame:
    return ss.shared_tokens(read_table(spark, root, "sessions"))


def expired_sessions(spark: SparkSession, root: str, now: str = ARCHIVE_AT) -> DataFrame:
    return ss.expired(read_table(spark, root, "sessions"), now)


def session_expiry_report(spark: SparkSession, root: str) -> DataFrame:
    """Sessions expiring per hour of each day against their use, to size cookie lifetimes."""
    log, sessions = _log_and_sessions(spark, root)
    return ss.expiry_by_hour(sessions, log)


def peak_live_sessions_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The most sessions and accounts signed in at once on each day, to size the server."""
    return ss.daily_peaks(read_table(spark, root, "sessions"))


def csrf_widening_impact(spark: SparkSession, root: str, guarded: tuple[str, ...] = WIDER_GUARD) -> DataFrame:
    """Requests accepted today that a CSRF check of the ``guarded`` operations would refuse, per day and operation."""
    log, sessions = _log_and_sessions(spark, root)
    both = [rq.authorize(requests, sessions) for requests in (log, read_table(spark, root, "replay_log"))]
    return rq.csrf_widening(both[0].unionByName(both[1]), guarded)


def shareable_request_log(spark: SparkSession, root: str, secret: bytes | None = None) -> DataFrame:
    """The request log without secrets and personal text, for analysis and bug reports.

    The same ``secret`` gives the same clients in later runs. Without one, a fresh one is drawn and forgotten.
    """
    return rq.shareable(read_table(spark, root, "request_log"), secret or secrets.token_bytes(32))


def run_shareable_request_log(spark: SparkSession, root: str, out_base: str, secret: bytes, version: str | None = None) -> str:
    """Write the shareable copy of the log to a new folder; returns the folder."""
    path = f"{out_base.rstrip('/')}/shareable_request_log/{version or new_version()}"
    shareable_request_log(spark, root, secret).write.mode("errorifexists").parquet(path)
    return path
