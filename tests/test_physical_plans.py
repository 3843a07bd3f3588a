"""Test physical plan properties that determine scalability but are not visible in query results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, md5, when

from civic_metrics import storage
from civic_metrics.defaults import RUN_DAY
from civic_metrics.operators import graphs
from civic_metrics.operators.fuzzy import one_edit_pairs, similar_pairs
from civic_metrics.operators.joins import join_dimension
from civic_metrics.operators.ordering import keep_last
from civic_metrics.plans.catalogue.jobs import (
    publish_catalogue_delivery,
    publish_flat_catalogue,
)
from civic_metrics.plans.code_hosting import activity
from civic_metrics.plans.migration.geocoding import geocode
from civic_metrics.plans.migration.place_search import search_places
from civic_metrics.plans.migration.typed_places import locate_typed_places
from civic_metrics.query_index import all_queries
from civic_metrics.session import measured_broadcasts, temporary_settings
from civic_metrics.sinks.output import OutputFolder
from civic_metrics.sources import text_files
from civic_metrics.sources.tables import SCHEMAS, read_table
from tests.support.tables import write_files, write_tables


def get_physical_plan(df: DataFrame) -> str:
    with temporary_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the initial physical plan of each intermediate table, before AQE has any runtime statistics."""
    plans = []
    write_and_read = storage._write_and_read

    def capture_plan_and_write(df: DataFrame, path: str) -> DataFrame:
        plans.append(get_physical_plan(df))
        return write_and_read(df, path)

    monkeypatch.setattr(storage, "_write_and_read", capture_plan_and_write)
    return plans


@pytest.fixture
def places_and_register(spark):
    """Return synthetic places and a register. The places are at edit distance 0, 1 and 2 from its first entry."""
    places = [
        (i, name, "AA")
        for i, name in enumerate(["Velmorana", "Velmoranx", "Vxlmoranx"])
    ]
    entries = [
        (i, str(i), name, "AA", "official", 45.0, 9.0)
        for i, name in enumerate(["Velmorana", "Velmorino"])
    ]
    places_df = spark.createDataFrame(places, SCHEMAS["typed_places"])
    return places_df, spark.createDataFrame(entries, SCHEMAS["place_register"])


def test_dimension_join_splits_skewed_partition_unlike_plain_join(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    facts = spark.range(300_000, numPartitions=8).select(
        key, md5(col("id").cast("string")).alias("payload")
    )
    dimension = (
        spark.range(300_000)
        .groupBy(floor(col("id") / 2).alias("key"))
        .agg(F.max("id").alias("value"))
    )
    large_job_settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "500k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "500k",
    }

    def uses_skew_join(joined: DataFrame) -> bool:
        summary = joined.agg(F.max("payload"), F.max("value"))
        summary.collect()
        return "skew=true" in get_physical_plan(summary)

    with temporary_settings(spark, large_job_settings):
        assert uses_skew_join(join_dimension(facts, dimension, ["key"]))
        assert not uses_skew_join(facts.join(dimension, "key", "left"))


def test_duplicates_are_removed_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        keep_last(read_table(spark, sample_dir, "subscribers"), ["address"], "seq")
    )
    assert plan.index("Exchange") < plan.index("partial_max_by")


def test_incremental_run_pushes_down_date_filters(spark, sample_dir):
    records = read_table(spark, sample_dir, "code_activity")
    plan = get_physical_plan(
        activity.compute_daily_metrics(
            records, RUN_DAY, activity.created_after_day(RUN_DAY.replace(month=6))
        )
    )
    pushed = " ".join(re.findall(r"PushedFilters: .*?, ReadSchema", plan))
    assert (
        "GreaterThanOrEqual(created_at,2022-06-02)" in pushed
        and "LessThan(created_at,2022-07-01)" in pushed
    )


@pytest.mark.parametrize(
    ("query", "unread"),
    [
        ("card_national_coverage", "data_prima_emissione"),
        ("catalogue_reuse_shares", "vitality_data_chart"),
        ("newsletter_traffic_conversion", "message"),
        ("migration_vendor_progress", "nome_comune"),
        ("community_monthly_overview", "author_name"),
    ],
)
def test_unused_columns_are_pruned(spark, sample_dir, query, unread):
    schemas = re.findall(
        "ReadSchema: .*", get_physical_plan(all_queries()[query](spark, sample_dir))
    )
    assert schemas and not any(unread in schema for schema in schemas)


@pytest.mark.parametrize(
    ("query", "parser"),
    [
        ("migration_geolocation", "ArrowEvalPython"),
        ("migration_anomaly_ranking", "ArrowEvalPython"),
        ("onboarding_funnel_by_region", "ArrowEvalPython"),
        ("forum_author_cohorts", "from_json(StructField(forum_posts"),
        ("newsletter_traffic_conversion", "from_json(StructField(traffic_totals"),
        ("web_traffic_report_gaps", "from_json(StructField(traffic_totals"),
    ],
)
def test_documents_are_parsed_once(spark, sample_dir, query, parser):
    assert get_physical_plan(all_queries()[query](spark, sample_dir)).count(parser) == 1


@pytest.mark.parametrize(
    "query", ["repository_leaderboard", "migration_anomaly_ranking"]
)
def test_rank_limit_is_applied_before_shuffle(spark, sample_dir, query):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_physical_plan(all_queries()[query](spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "query",
    ["identity_breakdown_cube", "province_digital_uptake", "reuser_name_matching"],
)
def test_totals_and_fuzzy_matches_avoid_cross_joins(spark, sample_dir, query):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin",
        get_physical_plan(all_queries()[query](spark, sample_dir)),
    )


def test_similar_pairs_uses_sort_merge_join(spark):
    texts = storage.materialize(
        spark.range(100).selectExpr("hex(id) AS typed"), "texts"
    )
    assert "SortMergeJoin [_key" in get_physical_plan(
        similar_pairs(texts, texts.toDF("known"), "typed", "known")
    )


def test_measured_broadcasts_does_not_broadcast_exploded_table(spark):
    small = storage.materialize(spark.range(100, numPartitions=1), "small")
    exploded = small.selectExpr("explode(sequence(id * 1000, id * 1000 + 999)) AS id")

    def is_broadcast(right_df: DataFrame) -> bool:
        summary = spark.range(10**6).join(right_df, "id").groupBy().count()
        summary.collect()
        return "BroadcastExchange" in get_physical_plan(summary)

    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        with measured_broadcasts(spark):
            assert is_broadcast(small) and not is_broadcast(exploded)
        assert is_broadcast(exploded)


def test_search_places_has_no_broadcast_in_initial_plans(
    places_and_register, stored_plans
):
    results = search_places(*places_and_register).select(
        "place_id", "edits", "codice_istat", "candidates"
    )
    assert sorted(results.collect()) == [(edits, edits, "0", 1) for edits in range(3)]
    assert stored_plans and not any(
        "BroadcastExchange" in plan for plan in stored_plans
    )


def test_locate_typed_places_has_no_broadcast_in_initial_plans(
    places_and_register, stored_plans
):
    results = locate_typed_places(*places_and_register).select(
        "place_id", "typing_errors", "codice_istat", "outcome"
    )
    assert sorted(results.collect()) == [
        (errors, errors, "0", "in_province") for errors in range(3)
    ]
    assert stored_plans and not any(
        "BroadcastExchange" in plan for plan in stored_plans
    )


def test_one_edit_pairs_uses_sort_merge_join(spark):
    texts = storage.materialize(
        spark.range(100).selectExpr("hex(id) AS typed"), "texts"
    )
    assert "SortMergeJoin [_key" in get_physical_plan(
        one_edit_pairs(texts, texts.toDF("known"), "typed", "known")
    )


def test_geocode_has_no_broadcast_in_initial_plans(
    spark, places_and_register, stored_plans
):
    mentions = places_and_register[0].selectExpr(
        "place_id AS codice_istat", "nome", "provincia", "0 AS order"
    )
    gazetteer = spark.createDataFrame(
        [(1, "gazetteer", "Velmorana AA", 45.0, 9.0)], SCHEMAS["geo_lookup"]
    )
    results = sorted(geocode(mentions, gazetteer).collect())
    assert [row.method for row in results] == [
        "same_name",
        "typing_error",
        "province_centre",
    ]
    assert stored_plans and not any(
        "BroadcastExchange" in plan for plan in stored_plans
    )


@pytest.mark.parametrize(("size", "tasks"), [(3, 2), (100_000, 4)])
def test_pagerank_iterations_are_partitioned_without_reshuffling_edges(
    spark, stored_plans, size, tasks
):
    ring = spark.range(size).selectExpr("id AS source", f"(id + 1) % {size} AS target")
    rank_range = graphs.pagerank(ring).selectExpr("min(rank)", "max(rank)").first()
    assert tuple(rank_range) == pytest.approx((1 / size, 1 / size))
    iteration_plans = "\n".join(
        plan for plan in stored_plans if "InMemoryRelation" in plan
    )
    partitions = max(2, min(tasks, spark.sparkContext.defaultParallelism))
    assert set(re.findall(r"hashpartitioning\(slot#\w+, (\d+)\)", iteration_plans)) == {
        str(partitions)
    }
    assert "ENSURE_REQUIREMENTS" not in iteration_plans


@pytest.fixture
def large_catalogue(tmp_path, monkeypatch):
    """Return a directory with a YAML list of slugs 1 to 100, lowering the size thresholds so it uses every core."""
    monkeypatch.setattr(text_files, "BLOCK_BYTES", 100)
    monkeypatch.setattr(text_files, "ONE_TASK_BYTES", 0)
    return write_files(
        tmp_path / "delivery",
        {"catalogue.yml": "".join(f"- slug: {seq}\n" for seq in range(1, 101))},
    )


def max_python_operators(plans: list[str]) -> int:
    """Return the maximum number of Python operators per plan. Each holds its own worker process for the whole task."""
    return max(len(re.findall(r"EvalPython|InArrow|InPandas", plan)) for plan in plans)


def test_large_catalogue_is_flattened_with_one_worker_per_task(
    spark, large_catalogue, output_dir, stored_plans
):
    flat = publish_flat_catalogue(spark, large_catalogue, output_dir)
    assert sorted(flat.selectExpr("int(slug)").collect()) == [
        (seq,) for seq in range(1, 101)
    ]
    assert max_python_operators(stored_plans) == 1


def test_large_delivery_preserves_order_with_one_worker_per_task(
    spark, tmp_path, large_catalogue, stored_plans
):
    output = OutputFolder(spark, str(tmp_path / "store"))
    registry = write_tables(tmp_path / "raw", admin_registry=[])
    publish_catalogue_delivery(spark, large_catalogue, output.root, registry)
    stored = output.read("software_catalogue").selectExpr("seq", "int(slug)")
    assert sorted(stored.collect()) == [(seq, seq) for seq in range(1, 101)]
    assert max_python_operators(stored_plans) == 1
