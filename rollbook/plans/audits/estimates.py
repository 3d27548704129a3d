"""Fast approximate aggregations that shuffle small, mergeable sketches instead of raw values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    xxhash64,
)

from rollbook.functions.text import null_if_empty
from rollbook.operators.frames import create_literal_df, union_all
from rollbook.operators.joins import lookup_join, materialize_if_large
from rollbook.operators.rewrite import replace_ids
from rollbook.plans.attendance.records import EVENT_COLUMNS, build_event_records
from rollbook.plans.references import select_reference_values
from rollbook.schema import REFERENCES, Tables

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8% and stay compact at low cardinality.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000

# Columns that tend to contain placeholder ids, and the minimum share of a column's rows for an id to be reported.
CATCH_ALL_COLUMNS = (
    "attendance.user_id",
    "event_instances.org_id",
    "event_instances.location_id",
    "event_type_links.event_type_id",
)
CATCH_ALL_SHARE_THRESHOLD = 0.0075
# A frequent-items sketch of this size has a count error below 0.1% of its rows and reports every id above that share.
_TRACKED_IDS, _REPORTED_IDS = 5_000, 1_000
# Per-partition sketches are merged in this many tasks per column, and the resulting estimates are then summed.
_SKETCH_GROUPS = 256


def estimate_import_scope(uploads: DataFrame) -> DataFrame:
    """Estimate the distinct orgs, locations, users and events per attendance file and overall (scope ``all``)."""
    sketch_inputs = {
        "org_estimate": null_if_empty("org_id"),
        "location_estimate": null_if_empty("location_id"),
        "user_estimate": null_if_empty("user_id"),
        "event_estimate": xxhash64("file_id", *EVENT_COLUMNS),
    }
    file_sketches = (
        build_event_records(uploads)
        .groupBy("file_id")
        .agg(
            count("*").alias("record_count"),
            *[
                _hll_sketch(column).alias(name)
                for name, column in sketch_inputs.items()
            ],
        )
    )
    scoped_sketches = file_sketches.withColumn(
        "scope", expr("explode(array(CAST(file_id AS STRING), 'all'))")
    )
    default_total = create_literal_df(
        uploads.sparkSession,
        [{"scope": "all", "record_count": 0}],
        "scope STRING, record_count BIGINT",
    )
    return (
        union_all([scoped_sketches, default_total])
        .groupBy("scope")
        .agg(
            F.sum("record_count").alias("record_count"),
            *[_hll_union_estimate(name).alias(name) for name in sketch_inputs],
        )
    )


def estimate_merged_org_reach(tables: Tables, org_pairs: DataFrame) -> DataFrame:
    """Estimate the number of distinct attendees per org after applying the given org merges."""
    event_orgs = (
        tables["event_instances"]
        .where("org_id IS NOT NULL")
        .selectExpr("id AS event_instance_id", "org_id")
    )
    org_sketches = (
        lookup_join(
            tables["attendance"].where("NOT is_planned"),
            event_orgs,
            "event_instance_id",
            "inner",
        )
        .groupBy("org_id")
        .agg(
            count("*").alias("attendance_count"),
            _hll_sketch(col("user_id")).alias("users"),
        )
    )
    return (
        replace_ids(materialize_if_large(org_sketches), "org_id", org_pairs)
        .groupBy("org_id")
        .agg(
            F.sum("attendance_count").alias("attendance_count"),
            _hll_union_estimate("users").alias("user_estimate"),
        )
    )


def estimate_head_count_quantiles(instances: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile head count for each org."""
    quantiles = percentile_approx("pax_count", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        instances.where("org_id IS NOT NULL AND pax_count IS NOT NULL")
        .groupBy("org_id")
        .agg(count("*").alias("instance_count"), quantiles.alias("at"))
        .selectExpr(
            "org_id", "instance_count", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
        )
    )


def find_catch_all_ids(tables: Tables) -> DataFrame:
    """Find ids referenced so often that they are probably placeholders, such as a shared guest account."""
    references = [
        reference for reference in REFERENCES if reference.name in CATCH_ALL_COLUMNS
    ]
    frequent_ids = (
        select_reference_values(tables, references)
        .withColumn("sketch_group", pmod(spark_partition_id(), lit(_SKETCH_GROUPS)))
        .groupBy("reference", "sketch_group")
        .agg(
            expr(f"approx_top_k(id, {_REPORTED_IDS}, {_TRACKED_IDS}) AS commonest"),
            count("*").alias("rows"),
        )
        .withColumn("total_rows", expr("sum(rows) OVER (PARTITION BY reference)"))
        .selectExpr("reference", "total_rows", "inline(commonest) AS (id, estimate)")
        .groupBy("reference", "id")
        .agg(
            F.sum("estimate").alias("row_estimate"),
            F.max("total_rows").alias("total_rows"),
        )
    )
    return frequent_ids.where(
        col("row_estimate") >= CATCH_ALL_SHARE_THRESHOLD * col("total_rows")
    )


def _hll_sketch(column: Column) -> Column:
    return hll_sketch_agg(column, _HLL_LG_CONFIG_K)


def _hll_union_estimate(sketch_column: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_column))
