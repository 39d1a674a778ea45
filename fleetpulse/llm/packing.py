"""Bin-pack document pieces into as few training sequences as possible.

:mod:`fleetpulse.llm.cutting_stock` computes a single packing plan for the corpus from the histogram
of piece lengths. Pieces and plan slots are both numbered in length order, and the n-th piece is
assigned to the n-th slot, so each task only processes the pieces in its own partition.
"""

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.corpus import store
from fleetpulse.llm.cutting_stock import Plan, plan_sequences
from fleetpulse.operators.sequences import ORDINAL_COLUMN, Sequences


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both contiguous from 0, to rows with a ``length`` column.

    Existing columns with those names are overwritten. All others are passed through, so use
    :func:`pack_sequences` for large payloads. Duplicate rows are separate pieces, pieces of equal length
    are ordered by row hash, and empty input gives empty output. Rows whose length is null, below 1 or
    above ``capacity`` are kept with a null ``sequence_id`` and ``offset``.
    """
    length = F.col("length").cast("long")
    keyed_df = store(
        pieces.select(
            F.when(length.between(1, capacity), length)
            .otherwise(capacity + 1)
            .alias("length"),
            F.xxhash64(F.to_json(F.struct("*"))).alias("draw"),
            F.monotonically_increasing_id().alias("serial"),
            F.struct("*").alias("piece"),
        )
    )
    is_valid_length = F.col("length") <= capacity
    plan = plan_sequences(
        dict(
            sorted(keyed_df.filter(is_valid_length).groupBy("length").count().collect())
        ),
        capacity,
    )
    numbered_df = Sequences.by_order(keyed_df, ["length"], ["draw", "serial"]).rows
    # Use explode so a downstream filter cannot duplicate the UDF call, which would need a second Python worker.
    slots = F.array(F.when(is_valid_length, _locate_slot(plan, F.col(ORDINAL_COLUMN))))
    assigned_df = numbered_df.select("piece", F.explode(slots).alias("slot"))
    slot = F.col("slot")
    piece = (
        F.col("piece")
        .withField("sequence_id", slot["sequence"])
        .withField("offset", slot["offset"])
    )
    return assigned_df.select(piece.alias("piece")).select("piece.*")


def pack_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Run :func:`pack_pieces` and :func:`assemble_sequences` on the output of ``tokenize_into_pieces``.

    Slots are assigned without the token ids, which are joined back afterwards.
    """
    keyed_df = store(pieces.withColumn("serial", F.monotonically_increasing_id()))
    layout_df = pack_pieces(
        keyed_df.select("serial", "doc_id", "start", "length"), capacity
    )
    return assemble_sequences(
        layout_df.join(keyed_df.select("serial", "ids"), "serial")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its pieces' concatenated ``ids``, ``doc_ids``, ``offsets`` and ``starts``.

    Null ``doc_id`` values keep their position in the array. Pieces with no sequence are dropped, other
    columns are ignored, and empty input gives empty output.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "ids"))
    ).alias("parts")
    return (
        # Repartition first: a task rarely has two pieces of one sequence, so map-side aggregation would not help.
        packed.filter(F.isnotnull("sequence_id"))
        .repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            F.col("parts.start").alias("starts"),
        )
    )


def _locate_slot(plan: Plan, ordinal: Column) -> Column:
    """Return the ``sequence`` and ``offset`` of the slot with the given ordinal.

    A run covers the slots of one length across all sequences of one configuration, so the lookup
    table is as small as the plan. A trailing sentinel run handles ordinals beyond the plan.
    """
    runs, first_sequence = [], 0
    for configuration, count in sorted(plan.items()):
        offset = 0
        for length, group in groupby(configuration):
            num_slots = len(list(group))
            runs.append((length, first_sequence, offset, num_slots, num_slots * count))
            offset += num_slots * length
        first_sequence += count
    lengths, first_sequences, offsets, slots_per_sequence, run_sizes = np.array(
        [*sorted(runs), (0, 0, 0, 1, 0)]
    ).T
    run_starts = np.cumsum(run_sizes) - run_sizes

    @F.arrow_udf("sequence long, offset long")
    def locate(ordinals: pa.Array) -> pa.Array:
        ordinal_values = ordinals.to_numpy()
        run_idx = run_starts.searchsorted(ordinal_values, "right") - 1
        sequence_idx, slot_idx = np.divmod(
            ordinal_values - run_starts[run_idx], slots_per_sequence[run_idx]
        )
        slots = [
            first_sequences[run_idx] + sequence_idx,
            offsets[run_idx] + slot_idx * lengths[run_idx],
        ]
        return pa.StructArray.from_arrays(slots, ["sequence", "offset"])

    return locate(ordinal)
