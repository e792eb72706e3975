"""Batch-partitioned Parquet tables with idempotent writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sproutline.operators.joins import look_up
from sproutline.sources.storage import read_parquet_or_empty
from sproutline.sources.tables import to_struct_type

NUM_SHARDS = 64


class BatchLog:
    """An append-only Parquet table partitioned by batch. A rerun overwrites its own partition."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self.spark = spark
        self.folder = folder
        self.schema = StructType(
            [*to_struct_type(schema), StructField("batch", LongType())]
        )

    def put(self, rows: DataFrame, batch_id: int, **options: str) -> None:
        rows.write.options(**options).parquet(
            f"{self.folder}/batch={batch_id}", mode="overwrite"
        )

    def read(self) -> DataFrame:
        """Read all batches, including the ``batch`` partition column."""
        return read_parquet_or_empty(self.spark, self.folder, self.schema)

    def read_batch(self, batch_id: int) -> DataFrame:
        return self.read().filter(F.col("batch") == batch_id)


class ShardedLog(BatchLog):
    """A ``BatchLog`` that is also hash-partitioned by ``key``, so lookups can prune partitions."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | str, key: str
    ):
        super().__init__(spark, folder, schema)
        self.schema.add("shard", LongType())
        self.key = key

    def put(self, rows: DataFrame, batch_id: int, **options: str) -> None:
        rows = rows.withColumn("shard", F.pmod(F.xxhash64(self.key), F.lit(NUM_SHARDS)))
        writer = (
            rows.hint("rebalance", "shard")
            .write.options(**options)
            .partitionBy("shard")
        )
        writer.parquet(f"{self.folder}/batch={batch_id}", mode="overwrite")

    def sharing_keys_with(self, batch_id: int) -> DataFrame:
        """Return rows from all batches whose key appears in the given batch."""
        batch_df = self.read_batch(batch_id)
        shards = [row.shard for row in batch_df.select("shard").distinct().collect()]
        candidates_df = self.read().filter(F.col("shard").isin(shards)).drop("shard")
        return look_up(
            candidates_df, batch_df.select(self.key).distinct(), self.key, "left_semi"
        )
