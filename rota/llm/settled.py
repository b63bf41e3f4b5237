"""Intermediate results in the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from rota.session import checkpointed, written

PROPAGATION = "spark.sql.constraintPropagation.enabled"


def settled(df: DataFrame, store: Callable[[DataFrame], DataFrame] = checkpointed) -> DataFrame:
    """``df`` written to the shared checkpoint folder, without its lineage.

    A checkpoint keeps the constraints that the optimizer infers for its
    columns. They multiply with each join of a loop until planning takes
    longer than the work, so they are not inferred while it is written.
    """
    conf = df.sparkSession.conf
    before = conf.get(PROPAGATION)
    conf.set(PROPAGATION, "false")
    try:
        return store(df)
    finally:
        conf.set(PROPAGATION, before)


def settled_table(df: DataFrame) -> DataFrame:
    """:func:`settled` for loops: a table, whose size is known from its files.

    A checkpoint keeps the size that the optimizer guesses, for a join the
    product of both sides. In a loop its digits double each round, until they
    fill the driver's memory.
    """
    return settled(df, written)
