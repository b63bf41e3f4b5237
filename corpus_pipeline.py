"""From raw documents to a training corpus: filter, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, folder of tables) and works on all that the one
before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rota.llm import decontaminate, mixing, near_dedup, sharding, toxicity
from rota.llm.columns import aside, unused
from rota.session import checkpoint_dir, written

SHARDS = 40


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that are more likely clean than toxic; the labels say what toxic means."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    judge = toxicity.train(docs, labels.filter(~toxicity.held_out()))
    return aside(docs, ["toxicity"], lambda d: toxicity.score(d, judge).filter("toxicity < 0.5").drop("toxicity"))


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, written once, and that column's name: doc_id may be null or repeated, and joins need a key."""
    path, row = f"{checkpoint_dir(docs.sparkSession)}/numbered-{uuid4()}", unused(docs, "_row")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path), row


def chosen(rows: DataFrame, row: str, kept: DataFrame) -> DataFrame:
    """The ``rows`` whose number is in ``kept``, a table of the column ``row``.

    The numbers are joined as bitmaps, one bit for each row, which stay small
    enough to send to the documents. So texts need no shuffle.
    """
    block, bits = unused(rows, "_block"), unused(rows, "_bits")
    bit = F.bitmap_bit_position(row)
    maps = written(kept.groupBy(F.bitmap_bucket_number(row).alias(block)).agg(F.bitmap_construct_agg(bit).alias(bits)))
    byte = F.conv(F.hex(F.substring(bits, (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn(block, F.bitmap_bucket_number(row)).join(maps, block)
            .filter(F.getbit(byte, (bit % 8).cast("int")) == 1).select(rows.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group whose members share 80% of their five-word shingles: the one with the smallest doc_id."""
    rows, row = numbered(docs)
    groups = near_dedup.near_duplicates(rows.select(F.col(row).alias("doc_id"), "text")).select(
        F.col("doc_id").alias(row), "component_id")
    # Row numbers depend on how files are split, so they only decide between equal texts of one doc_id.
    thin = rows.select(row, F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), row).alias("order"))
    kept = thin.join(groups, row).groupBy("component_id").agg(F.min("order")[row].alias(row)).select(row)
    return chosen(rows, row, kept).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    rows, row = numbered(docs)
    found = decontaminate.find_passages(
        rows.select(F.col(row).alias("doc_id"), "text"), spark.read.parquet(f"{tables}/benchmark.parquet"))
    clean = found.filter("n_hit = 0").select(F.col("doc_id").alias(row))
    return chosen(rows, row, clean).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents repeated or left out so that sources weigh 5, 2 and 1 in turn."""
    def repeated(docs: DataFrame) -> DataFrame:
        mixed = mixing.mix(docs, mixing.words(), F.array("source"), (5, 2, 1))
        return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("mix_copies")))).select(docs.columns)

    return aside(docs, (*mixing.RESULTS, "_copy"), repeated)


def shard(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in shuffled order, as ``SHARDS`` shards of equal row counts."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared checkpoint folder and read again."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid4()}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
