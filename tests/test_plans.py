"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F
from fleetpulse.operators.joins import salted_left_join, join_summary
from fleetpulse.operators.reports import (
    READING_FIELDS,
    get_daily_series,
    latest_daily,
    build_sensor_sequences,
)
from fleetpulse.operators.sequences import ORDINAL_COLUMN
from fleetpulse.plans.dashboards.connectivity import (
    portfolio_scorecard,
    silence_age_profile,
    worst_facilities,
)
from fleetpulse.plans.faults.open_tickets import aged_occurrences
from fleetpulse.plans.gateways.attribution import gateway_outage_attribution
from fleetpulse.plans.report.health import (
    REPORT_TABLES,
    build_report,
    read_report_sources,
    sensor_inventory,
)
from fleetpulse.plans.report.maintenance import ASSET_RULES
from fleetpulse.plans.report.replay import Cuts, replay_fleet
from fleetpulse.settings import DEFAULTS
from fleetpulse.sources.snapshot import read_table, read_tables
from tests.support import make_single_sensor_tables, write_snapshot

# These settings make Spark treat the test tables as too large to broadcast and their hot keys as skewed.
# The last one is Spark's default, which a caller's session may use.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def as_if_large(spark):
    original_conf = {key: spark.conf.get(key) for key in LARGE_DATA_CONF}
    for key, value in LARGE_DATA_CONF.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def build_skewed_df(spark):
    return spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )


def collect_shuffle_stats(df):
    """Execute the query and return each shuffle's partitioning and partition sizes in bytes."""
    df.toArrow()
    shuffles = {}
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "ShuffleQueryStage":
            stats = node.mapStats().get()
            shuffles[stats.shuffleId()] = node.outputPartitioning().toString(), list(
                stats.bytesByPartitionId()
            )
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return list(shuffles.values())


def test_report_broadcasts_only_row_bitmaps_and_runs_in_jvm(
    spark, sample, as_if_large, plan_of
):
    plan = plan_of(build_report(read_tables(spark, sample, *REPORT_TABLES)))
    assert not re.search(
        r"NestedLoop|Cartesian|Python|SinglePartition|RoundRobin|\bWindow|collect_",
        plan,
    )
    (broadcast,) = re.findall(r"\) BroadcastExchange\nInput .*", plan)
    assert re.findall(r"(\w+)#", broadcast) == ["_file", "_block", "_bits"]


def test_superseded_report_payloads_are_not_shuffled(spark, as_if_large):
    # One partition per day, with one report per sensor carrying about 300 bytes of incompressible text.
    padding = F.concat(
        *(F.sha2(F.concat_ws("-", "id", F.lit(n)), 384) for n in range(3))
    )
    fields = F.struct(
        (F.col("id") % 1000).cast("string").alias("id"), F.lit("DAILY").alias("type")
    )
    reports_df = spark.range(0, 24_000, numPartitions=24).select(
        F.col("id").alias("summary_id"),
        F.lit(None).cast("timestamp_ntz").alias("reported_at"),
        F.to_json(fields.withField("batch", padding)).alias("report"),
    )
    latest_df = latest_daily(reports_df, *READING_FIELDS)
    assert (
        sum(sum(sizes) for _, sizes in collect_shuffle_stats(latest_df)) < 40 * 24_000
    )
    assert sorted(row.summary_id for row in latest_df.collect()) == list(
        range(23_000, 24_000)
    )


def test_inventory_scans_summaries_and_positions_once(spark, sample, plan_of):
    plan = plan_of(sensor_inventory(spark, sample))
    assert (
        plan.count("endpoint_summaries.parquet") == plan.count("positions.parquet") == 1
    )
    assert "scratch" not in plan


def test_replay_joins_positions_before_exploding_and_splits_skewed_sensor(
    spark, tmp_path, as_if_large
):
    tables = make_single_sensor_tables({"temperature": 70})
    tables["positions"] = [
        {**tables["positions"][0], "position_id": n} for n in range(3000)
    ]
    sources = read_report_sources(
        spark, write_snapshot(tmp_path, **tables), with_rules=True
    )
    replay_df = replay_fleet(
        sources, Cuts.between(None, None, DEFAULTS), DEFAULTS, [], ASSET_RULES
    )
    findings_df = replay_df.select("position_id", "cut", "findings")
    sensor_shuffles = [
        (keys, sizes)
        for keys, sizes in collect_shuffle_stats(findings_df)
        if "(sensor#" in keys
    ]
    # Reports are shuffled for the daily aggregation and again by sensor; positions are shuffled to join them.
    assert len(sensor_shuffles) == 3 and not any(
        "cut#" in keys for keys, _ in sensor_shuffles
    )
    partition_sizes = max((sizes for _, sizes in sensor_shuffles), key=sum)
    assert max(partition_sizes) < 0.6 * sum(partition_sizes)
    rows = findings_df.collect()
    assert len(rows) == 21 * 3000
    assert sorted(row[:2] for row in rows if row.findings) == [
        (n, 20) for n in range(3000)
    ]


@pytest.mark.parametrize("job", [silence_age_profile, portfolio_scorecard])
def test_large_company_is_pre_aggregated_before_shuffle(
    spark, tmp_path, as_if_large, job
):
    tables = make_single_sensor_tables()
    tables["positions"] = [
        {**tables["positions"][0], "position_id": n, "board_id": n} for n in range(3000)
    ]
    tables["boards"] = [
        {"board_id": n, "asset_id": n, "activator_id": "S"} for n in range(3000)
    ]
    tables["assets"] = [{"asset_id": n, "facility_id": n} for n in range(3000)]
    tables["facilities"] = [{"facility_id": n, "tenant_id": 1} for n in range(3000)]
    shuffles = collect_shuffle_stats(job(spark, write_snapshot(tmp_path, **tables)))
    assert (
        max(
            max(sizes)
            for keys, sizes in shuffles
            if re.search("company_id|tenant_id", keys)
        )
        < 500
    )


def test_connected_positions_of_large_facility_are_evenly_partitioned(
    spark, tmp_path, as_if_large
):
    tables = make_single_sensor_tables() | {
        "gateways": [{"facility_id": "1", "health_check_date": 0}]
    }
    tables["positions"] = [
        {**tables["positions"][0], "position_id": n} for n in range(3000)
    ]
    shuffles = collect_shuffle_stats(
        gateway_outage_attribution(spark, write_snapshot(tmp_path, **tables))
    )
    partition_sizes = max(
        (sizes for keys, sizes in shuffles if "slot" in keys), key=sum
    )
    assert max(partition_sizes) < 1.3 * min(partition_sizes)


def test_join_to_aggregate_splits_skewed_key(spark, as_if_large, plan_of):
    joined_df = join_summary(
        build_skewed_df(spark), build_skewed_df(spark).groupBy("key").count(), "key"
    )
    assert len(joined_df.toArrow()) == 60_000
    assert "skew=true" in plan_of(joined_df)


def test_salted_left_join_splits_skewed_key_on_right_side(spark, as_if_large):
    joined_df = salted_left_join(
        spark.range(1001).toDF("key"), build_skewed_df(spark), "key"
    )
    rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == 60_001
    assert len({row.task for row in rows if row.key == 0}) > 1


def test_high_volume_sensor_is_split_across_blocks(spark, awkward):
    sequences = build_sensor_sequences(
        read_table(spark, awkward, "endpoint_summaries"), "firmware"
    )
    block_counts_df = sequences.rows.groupBy(
        "sensor", F.floor(F.col(ORDINAL_COLUMN) / sequences.block_size)
    ).count()
    max_sensor_rows = (
        sequences.rows.groupBy("sensor").count().agg(F.max("count")).first()[0]
    )
    assert block_counts_df.agg(F.max("count")).first()[0] < max_sensor_rows / 3


def test_filters_on_report_fields_do_not_reparse_json(spark, sample, plan_of):
    series_df = get_daily_series(
        read_table(spark, sample, "endpoint_summaries"), "temperature"
    )
    fallback_parse, main_parse = (
        line
        for line in plan_of(series_df, "simple").splitlines()
        if "from_json" in line
    )
    assert main_parse.count("from_json") == 1 and "Project" in main_parse
    assert "Project" in fallback_parse and fallback_parse.index(
        "RLIKE"
    ) < fallback_parse.index("from_json")


def test_latest_reports_use_partial_aggregation(spark, sample, plan_of):
    assert "partial_max_by" in plan_of(
        latest_daily(read_table(spark, sample, "endpoint_summaries"), "batch")
    )


def test_ranking_applies_group_limit_before_shuffle(spark, sample, plan_of):
    assert re.search(
        r"WindowGroupLimit .* 5, Partial",
        plan_of(worst_facilities(spark, sample), "simple"),
    )


def test_scans_prune_columns_and_push_down_filters(spark, sample, plan_of):
    attribution_plan = plan_of(gateway_outage_attribution(spark, sample))
    assert not re.search("details|complement|config", attribution_plan)
    assert re.search(r"PushedFilters: .*IsNull\(deleted_at\)", attribution_plan)
    occurrences_plan = plan_of(aged_occurrences(spark, sample))
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(created_at", occurrences_plan)
