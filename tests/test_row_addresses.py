"""Tests for fetching selected rows using bitmaps, in a single broadcast or in batches."""

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import row_addresses
from fleetpulse.operators.row_addresses import ROW_ADDRESS_COLUMN, MAX_BLOCKS, Addressed

# Selects bitmap word and block boundaries, a dense range and sparse rows, but nothing from the last file.
ROW_SELECTION_PREDICATE = "id < 15000 AND (id % 3000 IN (0, 63, 64, 511, 512) OR id BETWEEN 4000 AND 5000 OR id % 977 = 0)"


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """Return a DataFrame backed by six Parquet files of six bitmap blocks each."""
    path = str(tmp_path_factory.mktemp("addresses") / "table")
    spark.range(0, 18_000, numPartitions=6).write.parquet(path)
    return spark.read.parquet(path)


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.mark.parametrize("count_blocks", [True, False])
@pytest.mark.parametrize(
    "max_blocks, broadcasts", [(MAX_BLOCKS, [1]), (12, [2, 3]), (3, range(7, 11))]
)
def test_returns_exactly_the_selected_rows(
    table, monkeypatch, max_blocks, broadcasts, count_blocks
):
    original_marked = row_addresses._marked
    broadcast_sizes = []
    file_counts = []

    def spy_marked(df, bitmaps_df):
        broadcast_sizes.append(bitmaps_df.count())
        scan = df._jdf.queryExecution().sparkPlan().collectLeaves().head()
        file_counts.append(scan.selectedPartitions().totalNumberOfFiles())
        return original_marked(df, bitmaps_df)

    monkeypatch.setattr(row_addresses, "_marked", spy_marked)
    addressed = Addressed.of(table, count_blocks)
    assert ids(
        addressed.at(addressed.rows.filter(ROW_SELECTION_PREDICATE), max_blocks)
    ) == ids(table.filter(ROW_SELECTION_PREDICATE))
    assert len(broadcast_sizes) in broadcasts and max(broadcast_sizes) <= max_blocks
    # A file is scanned more than once only if it has more blocks than fit in one batch.
    assert sum(file_counts) <= 6 * max(6 / max_blocks, 1)


def test_empty_selection_returns_no_rows(table):
    addressed = Addressed.of(table)
    assert ids(addressed.at(addressed.rows.filter("id < 0"), max_blocks=1)) == []


def test_row_addresses_are_unique(spark, table):
    duplicated_df = table.select(F.explode(F.array("id", "id")).alias("id"))
    for source_df in (
        table.filter("id % 7 = 0"),
        duplicated_df,
        spark.read.parquet(*table.inputFiles() * 2),
    ):
        addressed = Addressed.of(source_df)
        min_addresses_df = (
            addressed.rows.filter(ROW_SELECTION_PREDICATE)
            .groupBy("id")
            .agg(F.min(ROW_ADDRESS_COLUMN).alias(ROW_ADDRESS_COLUMN))
        )
        assert ids(addressed.at(min_addresses_df)) == ids(
            source_df.filter(ROW_SELECTION_PREDICATE).distinct()
        )
