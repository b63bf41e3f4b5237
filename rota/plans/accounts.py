"""Login, credential and account jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rota.operators import accounts as acc
from rota.operators import logins as lg
from rota.operators import sessions as ss
from rota.sources.schemas import STORE_TABLES
from rota.sources.tables import new_version, read_table, write_and_publish

NOW = "2024-01-15 12:00:00"
TODAY = "2024-01-15"


def login_methods(spark: SparkSession, root: str) -> DataFrame:
    return lg.login_methods(read_table(spark, root, "accounts"),
                            read_table(spark, root, "email_password_logins"))


def login_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return lg.login_outcomes(read_table(spark, root, "login_attempts"),
                             read_table(spark, root, "email_password_logins")).select(
        "seq", "outcome", "account_id")


def top_failed_login_emails(spark: SparkSession, root: str) -> DataFrame:
    return lg.failed_login_emails(read_table(spark, root, "login_attempts"),
                                  read_table(spark, root, "email_password_logins"), 20)


def login_sessions(spark: SparkSession, root: str):
    """(new session rows, per-attempt outcomes) for the login attempts."""
    judged = lg.login_outcomes(read_table(spark, root, "login_attempts"),
                               read_table(spark, root, "email_password_logins"))
    rows, opened = ss.open_sessions(read_table(spark, root, "sessions"),
                                    judged.filter(F.col("outcome") == "ok"))
    outcomes = judged.filter(F.col("outcome") != "ok").select("seq", "outcome").unionByName(opened)
    return rows, outcomes


def open_login_sessions(spark: SparkSession, root: str) -> DataFrame:
    rows, _ = login_sessions(spark, root)
    return rows


def run_open_login_sessions(spark: SparkSession, root: str, out_base: str, version: str | None = None):
    rows, outcomes = login_sessions(spark, root)
    sessions = read_table(spark, root, "sessions").unionByName(rows.drop("seq"))
    return write_and_publish(spark, out_base, {"sessions": sessions, "login_outcomes": outcomes}, version)


def add_logins(spark: SparkSession, root: str) -> DataFrame:
    _, outcomes = lg.add_logins(read_table(spark, root, "email_password_logins"),
                                read_table(spark, root, "accounts"),
                                read_table(spark, root, "login_adds"))
    return outcomes


def run_add_logins(spark: SparkSession, root: str, out_base: str, version: str | None = None):
    new, outcomes = lg.add_logins(read_table(spark, root, "email_password_logins"),
                                  read_table(spark, root, "accounts"),
                                  read_table(spark, root, "login_adds"))
    return write_and_publish(spark, out_base, {"email_password_logins": new, "login_add_outcomes": outcomes},
                             version)


def change_passwords(spark: SparkSession, root: str) -> DataFrame:
    _, outcomes = lg.change_passwords(read_table(spark, root, "email_password_logins"),
                                      read_table(spark, root, "password_changes"))
    return outcomes


def run_change_passwords(spark: SparkSession, root: str, out_base: str, version: str | None = None):
    new, outcomes = lg.change_passwords(read_table(spark, root, "email_password_logins"),
                                        read_table(spark, root, "password_changes"))
    return write_and_publish(spark, out_base, {"email_password_logins": new,
                                               "password_change_outcomes": outcomes}, version)


def _bootstrap(spark, root):
    return lg.bootstrap_accounts(read_table(spark, root, "accounts"),
                                 read_table(spark, root, "bootstrap_keys"),
                                 read_table(spark, root, "sessions"),
                                 read_table(spark, root, "bootstrap_attempts"))


def bootstrap_accounts(spark: SparkSession, root: str) -> DataFrame:
    return _bootstrap(spark, root)[3]


def run_bootstrap_accounts(spark: SparkSession, root: str, out_base: str, version: str | None = None):
    """Write accounts, keys and sessions from one accepted set; publish only after all three."""
    accounts, keys, sessions, outcomes = _bootstrap(spark, root)
    return write_and_publish(spark, out_base, {
        "accounts": accounts, "bootstrap_keys": keys, "sessions": sessions,
        "bootstrap_outcomes": outcomes}, version)


def _register(spark, root):
    return lg.register_accounts(read_table(spark, root, "accounts"),
                                read_table(spark, root, "email_password_logins"),
                                read_table(spark, root, "login_adds"))


def register_accounts(spark: SparkSession, root: str) -> DataFrame:
    return _register(spark, root)[2]


def run_register_accounts(spark: SparkSession, root: str, out_base: str, version: str | None = None):
    accounts, logins, outcomes = _register(spark, root)
    return write_and_publish(spark, out_base, {
        "accounts": accounts, "email_password_logins": logins, "registration_outcomes": outcomes}, version)


def email_case_collisions(spark: SparkSession, root: str) -> DataFrame:
    return lg.case_collisions(read_table(spark, root, "email_password_logins"))


def account_summary(spark: SparkSession, root: str, now: str = NOW, today: str = TODAY) -> DataFrame:
    return acc.account_summary(
        read_table(spark, root, "accounts"), read_table(spark, root, "upkeep_items"),
        read_table(spark, root, "sessions"), read_table(spark, root, "email_password_logins"),
        read_table(spark, root, "request_log"), now, today)


def reminder_candidates(spark: SparkSession, root: str, now: str = NOW, today: str = TODAY,
                        quiet_days: int = 7) -> DataFrame:
    """Accounts to remind: overdue tasks and no signed-in request for ``quiet_days``."""
    return acc.reminder_candidates(read_table(spark, root, "upkeep_items"), read_table(spark, root, "sessions"),
                                   read_table(spark, root, "request_log"), now, today, quiet_days)


def login_failure_rate_by_day(spark: SparkSession, root: str) -> DataFrame:
    return lg.failure_rate_by_day(read_table(spark, root, "login_attempts"),
                                  read_table(spark, root, "email_password_logins"))


def account_export(spark: SparkSession, root: str) -> DataFrame:
    """One document per account with everything the store holds about it, without secrets."""
    return acc.account_documents({t: read_table(spark, root, t) for t in STORE_TABLES})


def run_account_export(spark: SparkSession, root: str, out_base: str, version: str | None = None) -> str:
    """Write one JSON document per account, a line each, to a new folder; returns the folder."""
    path = f"{out_base.rstrip('/')}/account_export/{version or new_version()}"
    account_export(spark, root).write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return path


def remove_unreachable_accounts(spark: SparkSession, root: str, now: str = "2024-02-01 00:00:00") -> DataFrame:
    """Accounts that nobody can sign in to again, with what is removed for each."""
    _, removed = acc.remove_unreachable({t: read_table(spark, root, t) for t in STORE_TABLES}, now)
    return removed


def run_remove_unreachable_accounts(spark: SparkSession, root: str, out_base: str, now: str, version: str | None = None):
    """Write accounts, sessions and tasks without the unreachable accounts, then publish them together."""
    new, removed = acc.remove_unreachable({t: read_table(spark, root, t) for t in STORE_TABLES}, now)
    return write_and_publish(spark, out_base, {
        **{t: new[t] for t in ("accounts", "sessions", "upkeep_items")}, "removed_accounts": removed}, version)


def account_retention(spark: SparkSession, root: str) -> DataFrame:
    """What share of the accounts created in each month still uses the application, week by week."""
    return acc.retention(read_table(spark, root, "accounts"), read_table(spark, root, "request_log"),
                         read_table(spark, root, "sessions"))
