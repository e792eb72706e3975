"""Streaming jobs for external service replies, which may be late, duplicated or truncated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutline.functions.numbers import utc_date
from sproutline.functions.payloads import is_json
from sproutline.operators.partitions import spread
from sproutline.plans.geography import geocoding
from sproutline.plans.geography.boundaries import TOWN
from sproutline.plans.survey.lookups import ADDRESS_CACHE, LEGISLATOR_CACHE
from sproutline.sources.batch_log import BatchLog
from sproutline.sources.feeds import (
    ARRIVAL_ORDER,
    get_accepted_records,
    feed,
    get_rejected_records,
)
from sproutline.sources.keyed_table import KeyedTable
from sproutline.sources.outputs import Outputs
from sproutline.sources.tables import SCHEMAS, Tables
from sproutline.streaming.runner import catch_up

REJECT_SCHEMA = f"{SCHEMAS['feed_records']}, reject_reason string"
CHILD_TOWN_SCHEMA = """
    child_id string, record_id bigint, indicator string, county_subdivision_geoid string,
    received_at timestamp"""


def child_towns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each child's town from geocoder replies, omitting addresses and coordinates."""
    tables = Tables(spark, data_dir)
    output_path = Outputs(spark, out_dir).personal.path("child_towns")
    table = KeyedTable(
        spark, output_path, CHILD_TOWN_SCHEMA, ["child_id"], ARRIVAL_ORDER
    )
    quarantine = BatchLog(spark, f"{output_path}/quarantine", REJECT_SCHEMA)
    town_index = geocoding.build_boundary_index(tables, [TOWN])

    def process_batch(records: DataFrame, batch_id: int) -> None:
        replies, invalid = geocoding.validate_replies(spread(records))
        quarantine.put(invalid, batch_id)
        town_geoid = F.max("geo_id").alias(geocoding.GEOID_COLUMNS[TOWN])
        towns = (
            geocoding.find_covering_boundaries(replies, town_index)
            .groupBy("child_id")
            .agg(town_geoid)
        )
        table.upsert(replies.join(towns, "child_id", "left"))

    source = tables.stream("feed_records", files_per_batch)
    catch_up(feed(source, geocoding.GEOCODE_FEED), output_path, process_batch)
    return table.read().drop("received_at")


def geocode_match_rate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track the geocoder's daily match rate, dropping duplicates however late they arrive.

    Deduplication requires one state entry per record, which is stored on disk.
    """
    records = Tables(spark, data_dir).stream("feed_records", files_per_batch)
    outcome = F.col("outcome")
    daily_rates = (
        geocoding.parse_replies(records)
        .select(
            "record_id",
            utc_date(F.col("received_at")).alias("received_day"),
            F.when(F.col("reject_reason").isNull(), F.col("indicator")).alias(
                "outcome"
            ),
        )
        .dropDuplicates(["record_id"])
        .groupBy("received_day")
        .agg(
            F.count_if(outcome == geocoding.MATCH).alias("matched"),
            F.count_if(outcome == geocoding.NO_MATCH).alias("unmatched"),
            F.count_if(outcome == geocoding.TIE).alias("tied"),
            F.count_if(outcome.isNull()).alias("invalid"),
        )
        .withColumn(
            "match_rate", F.expr("try_divide(matched, matched + unmatched + tied)")
        )
    )
    output_path = Outputs(spark, out_dir).path("geocode_match_rate")
    table = KeyedTable(spark, output_path, daily_rates.schema, ["received_day"])
    catch_up(
        daily_rates,
        output_path,
        lambda batch_df, _: table.upsert(batch_df),
        mode="update",
    )
    return table.read()


def lookup_caches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert incoming service replies into the address and legislator caches."""
    source = Tables(spark, data_dir).stream("feed_records", files_per_batch)
    reject_reason = F.when(F.col("record_key").isNull(), "no_key").when(
        ~is_json(F.col("payload")), "not_json"
    )
    validated = feed(source, ADDRESS_CACHE, LEGISLATOR_CACHE).withColumn(
        "reject_reason", reject_reason
    )
    output_path = Outputs(spark, out_dir).path("lookup_caches")
    table = KeyedTable(
        spark, output_path, source.schema, ["feed", "record_key"], ARRIVAL_ORDER
    )
    quarantine = BatchLog(spark, f"{output_path}/quarantine", REJECT_SCHEMA)

    def process_batch(records: DataFrame, batch_id: int) -> None:
        quarantine.put(get_rejected_records(records), batch_id)
        table.upsert(get_accepted_records(records))

    catch_up(validated, output_path, process_batch)
    return table.read().select("feed", "record_key", "record_id", "payload")
