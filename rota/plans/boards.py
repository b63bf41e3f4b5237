"""Board and due-date reports over a folder of store tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rota.functions import dates as D
from rota.operators import board
from rota.sources.tables import read_table

TODAY = "2024-01-15"
LIVE_AT = "2024-01-15 08:00:00"


def due_board(spark: SparkSession, root: str, today: str = TODAY) -> DataFrame:
    """Every account's Now and Backlog lists as of ``today``."""
    return board.due_board(read_table(spark, root, "upkeep_items"), today)


def live_accounts(sessions: DataFrame, now) -> DataFrame:
    """Accounts holding at least one session live at ``now``."""
    t = D.lit_ts(now)
    live = (t < F.col("expires_at")) & (F.col("created_at").isNull() | (F.col("created_at") <= t))
    return sessions.filter(live).select("account_id").distinct()


def board_for_live_sessions(spark: SparkSession, root: str, now: str = LIVE_AT,
                            today: str = TODAY) -> DataFrame:
    """Boards of the accounts a signed-in user could be looking at right ``now``."""
    items = read_table(spark, root, "upkeep_items")
    return board.boards_for(items, live_accounts(read_table(spark, root, "sessions"), now), today)


def due_counts_by_account(spark: SparkSession, root: str, today: str = TODAY) -> DataFrame:
    return board.due_counts(read_table(spark, root, "upkeep_items"), today)


def due_calendar(spark: SparkSession, root: str, today: str = TODAY) -> DataFrame:
    return board.due_calendar(read_table(spark, root, "upkeep_items"), today, 30)


def most_overdue_items(spark: SparkSession, root: str, today: str = TODAY) -> DataFrame:
    return board.most_overdue(read_table(spark, root, "upkeep_items"), today, 100)


def daily_due_digest(spark: SparkSession, root: str, today: str = TODAY) -> DataFrame:
    return board.due_digest(read_table(spark, root, "upkeep_items"), today)


def neglected_tasks(spark: SparkSession, root: str, today: str = TODAY) -> DataFrame:
    return board.neglected(read_table(spark, root, "upkeep_items"), today)


def approx_overdue_quantiles(spark: SparkSession, root: str, today: str = TODAY) -> DataFrame:
    return board.overdue_quantiles(read_table(spark, root, "upkeep_items"), today)
