"""Tests for snapshot reads, versioned tables, CSV files and scratch storage."""

from datetime import date, datetime
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetpulse.sources import stored
from fleetpulse.sources.csv_files import read_csv, write_csv
from fleetpulse.sources.schemas import SchemaError
from fleetpulse.sources.scratch import (
    IterationCheckpointer,
    materialize,
    scratch_space,
    get_checkpoint_root,
)
from fleetpulse.sources.snapshot import read_table
from fleetpulse.sources.stored import DailyTable, KeyedTable
from tests.support import assert_same_rows, frame

ID_VALUE_SCHEMA = "id int, value string"
ID_DATE_SCHEMA = "id int, day date"
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def test_schema_error_lists_every_missing_or_mistyped_column(spark, tmp_path):
    config = {"firmware": "G1", "net": {"mode": "4g"}, "channels": ["20"]}
    gateways = pa.table(
        {"gateway_id": ["GW-1"], "facility_id": [12], "config": [config]}
    )
    pq.write_table(gateways, tmp_path / "gateways.parquet")
    with pytest.raises(SchemaError) as exc_info:
        read_table(spark, str(tmp_path), "gateways")
    assert str(exc_info.value).split("; ") == [
        "gateways.facility_id is bigint, expected string",
        "gateways.health_check_date is missing",
        "gateways.config.net.signal is missing",
        "gateways.config.channels[] is string, expected bigint",
    ]


def test_read_table_accepts_narrower_types_and_extra_columns(spark, tmp_path):
    facilities_df = frame(
        spark,
        "extra int, tenant_id int, name string, facility_id bigint",
        [(0, 2, "Site", 1)],
    )
    facilities_df.write.parquet(f"{tmp_path}/facilities.parquet")
    assert_same_rows(
        read_table(spark, str(tmp_path), "facilities").collect(), [(1, "Site", 2)]
    )


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ID_VALUE_SCHEMA, ["id"])
    table.max_change_sets = 3
    assert table.read().collect() == []
    rng, expected = Random(2), {}
    for iteration in range(6):
        upserts = {
            key: rng.choice([None, f"v{iteration}"]) for key in rng.sample(range(8), 3)
        }
        deleted_keys = rng.sample(range(8), 2)
        table.upsert(
            frame(spark, ID_VALUE_SCHEMA, upserts.items()),
            replacing=frame(spark, "id int", zip(deleted_keys)),
        )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | upserts
        assert_same_rows(table.read().collect(), expected.items())
    assert [version.kind for version in table.current()] == [
        "full",
        "changes",
        "changes",
    ]
    assert len(table.superseded()) == 4


def test_upsert_moves_rows_between_independently_compacted_partitions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ID_DATE_SCHEMA, ["id"], F.col("day"))
    table.max_change_sets = 2
    rng, expected = Random(3), {}
    for _ in range(7):
        upserts = {
            key: rng.choice([MONDAY, TUESDAY, None]) for key in rng.sample(range(4), 2)
        }
        replaced_rows = {
            key: expected.pop(key)
            for key in {*upserts, rng.randrange(4)} & expected.keys()
        }
        table.upsert(
            frame(spark, ID_DATE_SCHEMA, upserts.items()),
            replacing=frame(spark, ID_DATE_SCHEMA, replaced_rows.items()),
        )
        expected |= upserts
        assert_same_rows(table.read().collect(), expected.items())
    assert "parts" in {version.kind for version in table.current()}
    expected_since_tuesday = (row for row in expected.items() if row[1] != MONDAY)
    assert_same_rows(table.read_since(TUESDAY).collect(), expected_since_tuesday)


def test_reads_and_writes_do_not_list_all_versions(spark, tmp_path, monkeypatch):
    table = DailyTable(spark, str(tmp_path), ID_DATE_SCHEMA, ["id"], "day")
    table.max_change_sets = 2
    table.append_new(frame(spark, ID_DATE_SCHEMA, [(0, MONDAY)]), "batch0")
    patterns = []
    original_list_paths = stored.list_paths
    monkeypatch.setattr(
        stored,
        "list_paths",
        lambda *args: patterns.append(args[1]) or original_list_paths(*args),
    )
    for batch_id in range(1, 6):
        table.append_new(
            frame(spark, ID_DATE_SCHEMA, [(batch_id, MONDAY)]), f"batch{batch_id}"
        )
    assert table.read().count() == 6 and len(table.current()) <= 3
    assert not any("version=*" in pattern for pattern in patterns)


def test_commits_are_recovered_when_manifest_is_stale_or_missing(
    spark, tmp_path, stopping
):
    table = KeyedTable(spark, str(tmp_path), ID_VALUE_SCHEMA, ["id"])
    table.replace(frame(spark, ID_VALUE_SCHEMA, [(1, "old")]))
    with stopping("changes"):
        table.upsert(frame(spark, ID_VALUE_SCHEMA, [(1, "new")]), step="batch0")
    (tmp_path / "version=00000002-changes-batch0" / stored.COMMIT_MARKER).touch()
    assert table.committed("batch0") and table.read().collect() == [(1, "new")]
    (tmp_path / stored.MANIFEST_FILE).unlink()
    assert table.committed("batch0") and table.read().collect() == [(1, "new")]


def test_interrupted_write_preserves_previous_version(spark, tmp_path, stopping):
    table = KeyedTable(spark, str(tmp_path), ID_VALUE_SCHEMA, ["id"])
    table.replace(frame(spark, ID_VALUE_SCHEMA, [(1, "old")]))
    with stopping("full"):
        table.replace(frame(spark, ID_VALUE_SCHEMA, [(2, "lost")]))
    assert_same_rows(table.read().collect(), [(1, "old")])
    table.replace(frame(spark, ID_VALUE_SCHEMA, [(3, "new")]))
    assert_same_rows(table.read().collect(), [(3, "new")])


def test_upsert_skips_already_committed_step(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ID_VALUE_SCHEMA, ["id"])
    for value in ("first", "replayed"):
        table.upsert(frame(spark, ID_VALUE_SCHEMA, [(1, value)]), step="batch0")
    assert_same_rows(table.read().collect(), [(1, "first")])


def test_daily_table_overwrites_only_written_partitions(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path), ID_DATE_SCHEMA, ["id"], "day")
    table.replace_days(frame(spark, ID_DATE_SCHEMA, [(1, MONDAY), (2, TUESDAY)]))
    table.replace_days(frame(spark, ID_DATE_SCHEMA, [(3, TUESDAY)]))
    assert_same_rows(table.read().collect(), [(1, MONDAY), (3, TUESDAY)])
    assert_same_rows(table.read([TUESDAY]).collect(), [(3, TUESDAY)])
    assert table.superseded() == []
    table.replace_days(frame(spark, ID_DATE_SCHEMA, [(4, MONDAY)]))
    assert table.superseded() == [table.versions()[0].path]


def test_append_new_deduplicates_keys_and_returns_same_rows_on_retry(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path), ID_DATE_SCHEMA, ["id"], "day")
    table.append_new(
        frame(spark, ID_DATE_SCHEMA, [(1, MONDAY), (1, MONDAY), (2, None)]), "batch0"
    )
    second_batch_df = frame(
        spark, ID_DATE_SCHEMA, [(1, MONDAY), (2, None), (3, TUESDAY)]
    )
    for _ in range(2):
        assert_same_rows(
            table.append_new(second_batch_df, "batch1").collect(), [(3, TUESDAY)]
        )
    assert table.append_new(second_batch_df, "batch2").collect() == []
    assert_same_rows(table.read().collect(), second_batch_df.collect())


def test_compaction_supersedes_all_appends_except_last_step(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path), ID_DATE_SCHEMA, ["id"], "day")
    for batch_id in range(3):
        table.append_new(
            frame(spark, ID_DATE_SCHEMA, [(batch_id, MONDAY)]), f"batch{batch_id}"
        )
    table.compact([MONDAY])
    assert_same_rows(
        table.read().collect(), [(batch_id, MONDAY) for batch_id in range(3)]
    )
    assert table.superseded() == [version.path for version in table.versions()[:2]]


def test_csv_round_trips_arbitrary_text(spark, tmp_path):
    # Synthetic strings that exercise CSV parser edge cases.
    rng = Random(4)
    tokens = [*'",\\\n\r \t#\0\ufeffé🙂', '""', "\r\n", "null", "1E3"]
    texts = [
        None,
        "",
        *tokens,
        *("".join(rng.choices(tokens, k=rng.randint(2, 4))) for _ in range(3000)),
    ]
    texts.append("long " * 300_000)
    timestamp = datetime(1969, 12, 31, 21)
    rows = [
        (text, n, 0.1 * n, timestamp, rng.choice(texts[:40]))
        for n, text in enumerate(texts)
    ]
    input_df = frame(
        spark,
        "a string, n bigint, x double, at timestamp_ntz, z string",
        [*rows, (None,) * 5],
    )
    headers = ["N° Coletas", "Tensão (V)", "x", "at", "z"]
    write_csv(input_df, f"{tmp_path}/csv", headers)
    assert_same_rows(
        read_csv(spark, f"{tmp_path}/csv", input_df.schema, headers).collect(),
        input_df.collect(),
    )


def get_first_input_file(df):
    return Path(df.inputFiles()[0].removeprefix("file:"))


def test_iteration_checkpointer_retains_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.advance(spark.range(1))
    second_df = checkpointer.advance(first_df.selectExpr("id + 1 AS id"))
    assert not get_first_input_file(first_df).exists() and second_df.collect() == [(1,)]


def test_scratch_space_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_space(spark):
        scratch_file = get_first_input_file(materialize(spark.range(3)))
        assert scratch_file.exists() and scratch_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scratch_file.exists()
    assert outer_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=spark_context))
