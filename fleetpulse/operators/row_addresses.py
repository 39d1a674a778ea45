"""Late materialization: fetch selected rows of a table without shuffling the rest.

A first pass over a few columns selects rows by *address*: their file and their row index within it. The
addresses are encoded as one bitmap per block of rows, and a second scan keeps the rows whose bit is set.

The bitmaps take under two bits per row, so they grow with the table and are broadcast only up to a size
limit. Above the limit, files are read in *batches*, each broadcasting only the bitmaps for its own files.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fleetpulse.sources.scratch import materialize, materialize_sequentially

ROW_ADDRESS_COLUMN = "row_address"

# A block is eight 64-bit words (one bit per row) and takes about 120 bytes to broadcast: about 60 MB in total.
MAX_BLOCKS = 2**19
_WORD_BITS, _BLOCK_BITS = 6, 9

_FILE = f"{ROW_ADDRESS_COLUMN}.file"
_PLACE = f"{ROW_ADDRESS_COLUMN}.place"
_BLOCK_INDEX_SQL = f"shiftright({_PLACE}, {_BLOCK_BITS})"
_WORD_INDEX_SQL = f"shiftright(int({_PLACE} % {2**_BLOCK_BITS}), {_WORD_BITS})"
_BIT_MASK_SQL = f"shiftleft(1L, int({_PLACE} % {2**_WORD_BITS}))"


@dataclass(frozen=True)
class Addressed:
    """``rows`` with a unique ``ROW_ADDRESS_COLUMN``, and an upper bound on how many ``blocks`` they span."""

    rows: DataFrame
    blocks: int | None = None

    @classmethod
    def of(cls, rows: DataFrame, count_blocks: bool = True) -> "Addressed":
        """Add row addresses to an optionally filtered Parquet scan. Any other input is materialized first.

        ``count_blocks`` costs an extra pass over the rows. Without it, :meth:`at` materializes and counts
        its bitmaps instead, and a file that the scan lists twice produces duplicate addresses.
        """
        if not _is_parquet_scan(rows):
            rows = materialize(rows)
        metadata = rows.metadataColumn("_metadata")
        file_hash = F.xxhash64(metadata["file_path"]).alias("file")
        row_index = metadata["row_index"].alias("place")
        addressed_df = rows.withColumn(
            ROW_ADDRESS_COLUMN, F.struct(file_hash, row_index)
        )
        if not count_blocks:
            return cls(addressed_df)
        # This reads no data columns unless the scan has a filter.
        file_stats_df = rows.groupBy(file_hash).agg(
            (F.max(row_index) + 1).alias("span"), F.count("*").alias("n")
        )
        num_blocks, has_duplicate_files = file_stats_df.selectExpr(
            f"sum(ceil(span / {2**_BLOCK_BITS}))", "any(n > span)"
        ).first()
        if has_duplicate_files:
            return cls.of(materialize(rows))
        return cls(addressed_df, num_blocks or 0)

    def at(self, addresses_df: DataFrame, max_blocks: int = MAX_BLOCKS) -> DataFrame:
        """Return the rows whose address is in ``addresses_df``, with at most ``max_blocks`` per broadcast."""
        word_exprs = (
            f"bit_or(if({_WORD_INDEX_SQL} = {i}, {_BIT_MASK_SQL}, 0))"
            for i in range(2 ** (_BLOCK_BITS - _WORD_BITS))
        )
        grouped_by_block = addresses_df.groupBy(
            F.expr(f"{_FILE} AS _file"), F.expr(f"{_BLOCK_INDEX_SQL} AS _block")
        )
        bitmaps = grouped_by_block.agg(
            F.expr(f"array({', '.join(word_exprs)}) AS _bits")
        )
        num_blocks = self.blocks
        if num_blocks is None:
            bitmaps = materialize(bitmaps)
            num_blocks = bitmaps.count()
        if num_blocks <= max_blocks:
            return _marked(self.rows, bitmaps)

        # A split is a whole file, or a part of a larger file that fits in one batch.
        split_key = F.expr(f"struct(_file, _block DIV {max_blocks})")
        bitmaps = materialize(bitmaps.repartitionByRange("_file", "_block"))

        def read_batch(first_split: Row, last_split: Row) -> DataFrame:
            bounds = (
                F.struct(*(F.lit(value).cast("long") for value in split))
                for split in (first_split, last_split)
            )
            batch_bitmaps = bitmaps.filter(
                F.col("_file").between(first_split[0], last_split[0])
                & split_key.between(*bounds)
            )
            return _marked(
                self.rows.filter(F.col(_FILE).between(first_split[0], last_split[0])),
                batch_bitmaps,
            )

        split_sizes = sorted(bitmaps.groupBy(split_key).count().collect())
        return materialize_sequentially(
            self.rows.limit(0),
            (
                read_batch(*bounds)
                for bounds in _iter_batch_bounds(split_sizes, max_blocks)
            ),
        )


def _is_parquet_scan(rows: DataFrame) -> bool:
    plan = rows._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter") and plan.deterministic():
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )


def _iter_batch_bounds(
    split_sizes: Iterable[tuple[Row, int]], max_blocks: int
) -> Iterator[tuple[Row, Row]]:
    """Yield the first and last split of each batch, given sorted ``(split, block count)`` pairs."""
    first_split = None
    last_split = None
    batch_size = 0
    for split, num_blocks in split_sizes:
        if batch_size + num_blocks > max_blocks:
            yield first_split, last_split
            batch_size = 0
        first_split = first_split if batch_size else split
        last_split = split
        batch_size = batch_size + num_blocks
    if batch_size:
        yield first_split, last_split


def _marked(rows: DataFrame, bitmaps: DataFrame) -> DataFrame:
    join_condition = f"{_FILE} = _file AND {_BLOCK_INDEX_SQL} = _block AND _bits[{_WORD_INDEX_SQL}] & {_BIT_MASK_SQL} <> 0"
    return rows.join(F.broadcast(bitmaps), F.expr(join_condition), "left_semi")
