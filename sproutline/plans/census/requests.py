"""Plan census API requests: one per county and chunk of mapped variables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sproutline.functions.text import trim, zero_pad
from sproutline.operators.numbering import add_row_numbers
from sproutline.plans.census.chunks import NAME
from sproutline.plans.census.demand import COUNTY_WIDTH
from sproutline.plans.geography.boundaries import TOWN


def get_counties(boundaries: DataFrame) -> DataFrame:
    """Return the ``state_id`` and zero-padded ``county_code`` of each county that has a town."""
    towns = boundaries.filter(
        (F.col("geo_level") == TOWN) & F.col("county_id").isNotNull()
    )
    county_code = zero_pad(F.col("county_id"), COUNTY_WIDTH).alias("county_code")
    return towns.select("state_id", county_code).distinct()


def build_code_chunks(mappings: DataFrame, chunk_size: int) -> DataFrame:
    """Deduplicate the mapped codes and split them into chunks, ordered by first occurrence."""
    if chunk_size < 1:
        raise ValueError("A chunk must hold at least one code.")
    occurrences = mappings.select(
        "record_id", "field_no", F.posexplode(F.split("codes", ","))
    )
    codes = occurrences.groupBy(trim(F.col("col")).alias("code")).agg(
        F.min(F.struct("record_id", "field_no", "pos")).alias("first_mention")
    )
    numbered = add_row_numbers(codes.filter("code != ''"), ["first_mention"], "place")
    return numbered.groupBy(F.expr(f"int(place DIV {chunk_size:d}) AS chunk_no")).agg(
        F.expr(
            f"concat_ws(',', '{NAME}', sort_array(collect_list((place, code))).code) AS fields"
        ),
        F.expr("int(count(*)) AS field_count"),
    )


def build_request_plan(
    mappings: DataFrame, boundaries: DataFrame, chunk_size: int
) -> DataFrame:
    """Build one request per county and code chunk, with the ``record_key`` of its response."""
    chunks = (
        build_code_chunks(mappings, chunk_size)
        .agg(F.collect_list(F.struct("*")))
        .scalar()
    )
    requests = (
        get_counties(boundaries)
        .withColumn("chunks", chunks)
        .select("*", F.inline("chunks"))
    )
    key_columns = ["state_id", "county_code", "chunk_no"]
    record_key = F.concat_ws("/", *key_columns).alias("record_key")
    return requests.select(*key_columns, record_key, "fields", "field_count")
