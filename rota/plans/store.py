"""Constraint checks, snapshot ingest and feed validation over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rota.operators import constraints as C
from rota.session import written
from rota.sources.schemas import FEEDS, STORE_TABLES
from rota.sources.tables import read_table, write_and_publish


def store_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, root, t) for t in STORE_TABLES}


def feed_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, root, t) for t in (*FEEDS, "request_log")}


def check_columns(spark: SparkSession, root: str) -> DataFrame:
    return C.check_columns(store_tables(spark, root))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return C.duplicate_keys(store_tables(spark, root))


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    return C.orphan_rows(store_tables(spark, root))


def ingest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, kept and quarantined per store table."""
    _, _, summary = C.ingest(store_tables(spark, root))
    return summary


def run_ingest_snapshot(spark: SparkSession, root: str, out_base: str, version: str | None = None):
    """Write the five clean tables and the quarantine, then publish them together."""
    clean, quarantine, summary = C.ingest(store_tables(spark, root), written)
    return write_and_publish(spark, out_base, {**clean, "quarantine": quarantine,
                                               "ingest_summary": summary}, version)


def repeated_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return C.repeated_deliveries(feed_tables(spark, root))


def validate_command_feeds(spark: SparkSession, root: str) -> DataFrame:
    return C.feed_problems(feed_tables(spark, root))


def run_validate_command_feeds(spark: SparkSession, root: str, out_base: str, version: str | None = None):
    """Write the problem rows to a quarantine table."""
    return write_and_publish(spark, out_base, {"feed_quarantine": validate_command_feeds(spark, root)},
                             version)


def parse_cooldowns(spark: SparkSession, root: str) -> DataFrame:
    return C.cooldown_values(read_table(spark, root, "item_creates"))
