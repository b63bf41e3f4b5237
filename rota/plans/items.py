"""Task-table jobs over a folder of store tables and command feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rota.operators import board, items
from rota.session import checkpointed
from rota.sources.tables import read_table, write_and_publish

TODAY = "2024-01-15"
END_OF_DAY = "2024-02-01"


def _tables(spark, root):
    return read_table(spark, root, "upkeep_items"), read_table(spark, root, "item_commands")


def create_items(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every create command, with the new task row of accepted ones."""
    return items.create_items(read_table(spark, root, "upkeep_items"),
                              read_table(spark, root, "accounts"),
                              read_table(spark, root, "item_creates"))


def complete_items(spark: SparkSession, root: str) -> DataFrame:
    return items.apply_commands(*_tables(spark, root), ops=("complete",))


def reschedule_items(spark: SparkSession, root: str) -> DataFrame:
    return items.apply_commands(*_tables(spark, root), ops=("reschedule",))


def delete_items(spark: SparkSession, root: str) -> DataFrame:
    return items.apply_commands(*_tables(spark, root), ops=("delete",))


def replay_item_commands(spark: SparkSession, root: str) -> DataFrame:
    return items.apply_commands(*_tables(spark, root))


def item_command_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return items.command_outcomes(*_tables(spark, root))


def command_activity_by_account(spark: SparkSession, root: str) -> DataFrame:
    return items.command_activity(*_tables(spark, root))


def foreign_item_commands(spark: SparkSession, root: str) -> DataFrame:
    return items.foreign_commands(*_tables(spark, root))


def touched_account_boards(spark: SparkSession, root: str, today: str = TODAY) -> DataFrame:
    """Boards after the commands, only for accounts whose commands changed something."""
    stored, commands = _tables(spark, root)
    touched = (items.command_outcomes(stored, commands).filter(F.col("outcome") == "ok")
               .select("account_id").distinct())
    # the new table is what a daily run writes; the board reads it back from there
    new = checkpointed(items.apply_commands(stored, commands).join(touched, "account_id", "left_semi"))
    return board.due_board(new, today)


def end_of_day_tables(spark: SparkSession, root: str, last_id: int | None = None):
    """(new task table, create outcomes, command outcomes) of one day's feeds."""
    stored, commands = _tables(spark, root)
    created = items.create_items(stored, read_table(spark, root, "accounts"),
                                 read_table(spark, root, "item_creates"),
                                 None if last_id is None else F.lit(last_id))
    new = items.apply_commands(stored, commands).unionByName(items.created_rows(created))
    return new, created, items.command_outcomes(stored, commands)


def end_of_day_board(spark: SparkSession, root: str, today: str = END_OF_DAY) -> DataFrame:
    """Every account's board after the month's creations and commands."""
    new, _, _ = end_of_day_tables(spark, root)
    # the new table is what a daily run writes; the board reads it back from there
    return board.due_board(checkpointed(new), today)


def run_end_of_day(spark: SparkSession, root: str, out_base: str, version: str | None = None,
                   last_id: int | None = None):
    """Write the new task table and both outcome tables, then publish them together.

    Ids depend only on the stored table and the feeds, so a rerun after a
    failure writes the same rows into a fresh folder. The published table
    ``last_item_id`` (last_id) holds the highest id used so far. Pass it as
    ``last_id`` to the next run, so that no id returns after its task is deleted.
    """
    new, created, outcomes = end_of_day_tables(spark, root, last_id)
    return write_and_publish(spark, out_base, {
        "upkeep_items": new,
        "item_create_outcomes": created.select("seq", "outcome", "id", "account_id"),
        "item_command_outcomes": outcomes,
        "last_item_id": items.last_item_id(read_table(spark, root, "upkeep_items"), created, last_id),
    }, version)


def run_item_commands(spark: SparkSession, root: str, out_base: str, ops=items.OPS,
                      version: str | None = None):
    """Apply the command feed (optionally only some ops) and publish the new task table.

    With a subset of ops, only commands of those ops are judged and reported.
    """
    stored, commands = _tables(spark, root)
    commands = commands.filter(F.col("op").isin(*ops))
    return write_and_publish(spark, out_base, {
        "upkeep_items": items.apply_commands(stored, commands, ops),
        "item_command_outcomes": items.command_outcomes(stored, commands, ops),
    }, version)


def run_create_items(spark: SparkSession, root: str, out_base: str, last_id: int | None = None,
                     version: str | None = None):
    """Append accepted creations to a new task snapshot; returns paths and the last id used."""
    stored = read_table(spark, root, "upkeep_items")
    created = items.create_items(stored, read_table(spark, root, "accounts"),
                                 read_table(spark, root, "item_creates"),
                                 None if last_id is None else F.lit(last_id))
    paths = write_and_publish(spark, out_base, {
        "upkeep_items": stored.unionByName(items.created_rows(created)),
        "item_create_outcomes": created,
    }, version)
    new_last = spark.read.parquet(paths["item_create_outcomes"]).agg(F.max("id")).first()[0]
    return paths, new_last if new_last is not None else last_id
