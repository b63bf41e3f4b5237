"""Task history jobs over a folder of store tables and command feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rota.operators import history
from rota.plans.items import end_of_day_tables
from rota.sources.tables import read_table, read_tables, write_and_publish

FIRST_DAY, LAST_DAY = "2024-01-01", "2024-01-31"
TODAY = "2024-01-15"


def task_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a task's due day, and how late each completion was."""
    return history.task_changes(*read_tables(spark, root, "upkeep_items", "item_commands"))


def backlog_by_day(spark: SparkSession, root: str, first: str = FIRST_DAY, last: str = LAST_DAY) -> DataFrame:
    """Open, due and overdue tasks, and accounts behind, at the end of each day: do users keep up?"""
    tables = read_tables(spark, root, "upkeep_items", "accounts", "item_creates", "item_commands")
    return history.backlog(history.task_versions(*tables, first, last), first, last)


def workload_forecast(spark: SparkSession, root: str, first: str = TODAY, days: int = 90) -> DataFrame:
    """Tasks each account has to do per day, with every task coming back after its cooldown."""
    return history.workload(read_table(spark, root, "upkeep_items"), first, days)


def task_snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """What the month's creations and commands change in the task table."""
    new, _, _ = end_of_day_tables(spark, root)
    return history.snapshot_changes(read_table(spark, root, "upkeep_items"), new)


def run_snapshot_changes(old: DataFrame, new: DataFrame, out_base: str, version: str | None = None) -> dict[str, str]:
    """Write and publish what differs between any two task snapshots, for a copy that follows the table."""
    return write_and_publish(old.sparkSession, out_base, {"upkeep_item_changes": history.snapshot_changes(old, new)}, version)
