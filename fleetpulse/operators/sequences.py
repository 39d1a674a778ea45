"""Window functions that stay parallel under heavy key skew.

``Window.partitionBy("sensor")`` sends all rows of a sensor to one task, and a sensor stuck in a
send loop can account for a third of the table. This module splits each key's rows into bounded blocks.
Windows run per block, and blocks exchange only what they need from each other: a few boundary
rows for :meth:`Sequences.nearby`, and one partial aggregate per block for :meth:`Sequences.running`.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetpulse.functions.numbers import floor_div
from fleetpulse.sources.scratch import materialize

ORDINAL_COLUMN = "ordinal"

_BLOCK_COLUMN = "_block"

# Blocks are hash-partitioned, so using several per partition balances the load.
_BLOCKS_PER_PARTITION = 4
_MAX_BLOCK_ROWS = 2**16

# monotonically_increasing_id stores the row index in this many low bits, and the partition id above them.
_PARTITION_SHIFT = 33

# Functions that merge the aggregate carried from other blocks with the aggregate within a block.
_MERGE_FUNCTIONS = {
    F.sum: lambda carry, block_agg: F.zeroifnull(carry) + F.zeroifnull(block_agg),
    F.max: F.greatest,
    F.min: F.least,
}


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate from a key's first row to the current row.

    Attributes:
        aggregate: ``F.sum``, ``F.max`` or ``F.min``. The sum over an empty frame is 0.
        value: The column to aggregate.
        inclusive: Whether to include the current row.
        backward: Whether to accumulate from the key's last row instead of its first.
    """

    aggregate: Callable[[Column | str], Column]
    value: Column | str
    inclusive: bool = True
    backward: bool = False

    def frame(
        self, partition_cols: Sequence[str], order_col: str, inclusive: bool
    ) -> WindowSpec:
        window = Window.partitionBy(*partition_cols).orderBy(
            F.desc(order_col) if self.backward else order_col
        )
        return window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)


@dataclass(frozen=True)
class Sequences:
    """A DataFrame whose rows are ordered within each key.

    Attributes:
        rows: The underlying DataFrame.
        keys: Non-null columns that identify the sequence a row belongs to.
        position: An integer ordering column that is unique within each key.
        block_size: The number of positions per block, and therefore the maximum rows per block.
    """

    rows: DataFrame
    keys: Sequence[str]
    position: str
    block_size: int

    @classmethod
    def by_order(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        gapless: bool = True,
    ) -> "Sequences":
        """Add an ``ordinal`` row number to ``df``; ``order_cols`` must be unique within each key.

        Range partitioning adapts to the data, so a hot key is split however its rows are distributed.
        Row offsets such as lag and lead need ``gapless`` numbering; running aggregates do not, and save
        a pass by disabling it.
        """
        sort_cols = [*keys, *order_cols]
        sorted_df = materialize(
            df.repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .withColumn(ORDINAL_COLUMN, F.monotonically_increasing_id())
        )
        if not gapless:
            return cls(sorted_df, keys, ORDINAL_COLUMN, _MAX_BLOCK_ROWS)
        partition_id = F.shiftright(ORDINAL_COLUMN, _PARTITION_SHIFT).cast("int")
        partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
        offsets = [
            0,
            *accumulate(
                partition_sizes.get(i, 0)
                for i in range(max(partition_sizes, default=0) + 1)
            ),
        ]
        offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[partition_id]
        numbered_df = sorted_df.withColumn(
            ORDINAL_COLUMN, offset + F.col(ORDINAL_COLUMN) % 2**_PARTITION_SHIFT
        )
        target_block_size = 1 + offsets[-1] // (_BLOCKS_PER_PARTITION * len(offsets))
        return cls(
            numbered_df, keys, ORDINAL_COLUMN, min(target_block_size, _MAX_BLOCK_ROWS)
        )

    def nearby(
        self,
        *steps: Callable[[WindowSpec], Mapping[str, Column]],
        before: int = 0,
        after: int = 0
    ) -> "Sequences":
        """Add window columns that look at most ``before`` positions back and ``after`` positions ahead.

        Each step receives the ordered window and may use columns from earlier steps, in which case
        ``before`` and ``after`` must cover their combined offsets.
        """
        position = F.col(self.position)
        target_blocks = F.sequence(
            self._block(position - after), self._block(position + before)
        )
        df = self.rows.withColumn(_BLOCK_COLUMN, F.explode(target_blocks))
        window = Window.partitionBy(*self.keys, _BLOCK_COLUMN).orderBy(position)
        for step in steps:
            df = df.withColumns(dict(step(window)))
        return replace(
            self, rows=df.filter(F.col(_BLOCK_COLUMN) == self._block(position))
        )

    def running(self, **aggregates: RunningAggregate) -> "Sequences":
        """Add running aggregates. The input is read twice, so it should be cheap to recompute."""
        df = self.rows
        if _BLOCK_COLUMN not in df.columns:
            df = df.withColumn(_BLOCK_COLUMN, self._block(F.col(self.position)))
        block_keys = [*self.keys, _BLOCK_COLUMN]
        partial_aggs, carry_cols, result_cols = [], [], {}
        for name, spec in aggregates.items():
            partial_aggs.append(spec.aggregate(spec.value).alias(name))
            carry = spec.aggregate(name).over(
                spec.frame(self.keys, _BLOCK_COLUMN, inclusive=False)
            )
            carry_cols.append(carry.alias(name))
            block_agg = spec.aggregate(spec.value).over(
                spec.frame(block_keys, self.position, spec.inclusive)
            )
            result_cols[name] = _MERGE_FUNCTIONS[spec.aggregate](
                F.col("_carried")[name], block_agg
            )
        carry_df = (
            df.groupBy(*block_keys)
            .agg(*partial_aggs)
            .select(*block_keys, F.struct(*carry_cols).alias("_carried"))
        )
        return replace(
            self,
            rows=df.join(carry_df, block_keys, "left")
            .withColumns(result_cols)
            .drop("_carried"),
        )

    def only(self, condition: Column | str) -> "Sequences":
        """Filter rows without renumbering them, and materialize the result to avoid recomputation."""
        return replace(self, rows=materialize(self.rows.filter(condition)))

    def _block(self, position: Column) -> Column:
        return floor_div(position, self.block_size)
