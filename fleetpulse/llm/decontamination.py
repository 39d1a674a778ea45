"""Benchmark contamination detection with SimHash, using only Spark built-in functions.

A document contains an item if a sliding window of the item's length is similar to the item. Both are
treated as bags of word shingles weighted by frequency, and compared by weighted Jaccard similarity.

1. Filter document shingles during the scan. For each item length, only shingles that occur in an item
   of that length can contribute to the similarity.
2. Slide a window of that length over the remaining shingles. Each shingle's bit votes are added when it
   enters and subtracted when it leaves, so running sums give every window's 60-bit SimHash
   (Charikar, STOC 2002), regardless of window length.
3. Split fingerprints into five blocks. Two fingerprints within a Hamming radius have a block within a
   fifth of that radius, so indexing nearby variants of the items' blocks finds every such pair (Norouzi,
   Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", CVPR 2012).
4. Compute the exact similarity of the resulting document-item candidate pairs in a second sweep.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.corpus import (
    ROW_KEY,
    wrap_with_row_key,
    row_key_columns,
    store,
    text_or_empty,
    join_results,
)
from fleetpulse.operators.joins import join_summary

_FINGERPRINT_BLOCKS = 5
_BLOCK_BITS = 12

# The vote counters for three bits are packed into one long, which supports items of up to two million words.
_COUNTER_BITS = 21
_COUNTERS_PER_LONG = 3


@dataclass(frozen=True)
class ContaminationConfig:
    """Matching thresholds and search settings for contamination detection.

    Attributes:
        similarity: Minimum weighted Jaccard similarity between a window and an item.
        shingle: Words per shingle. Words are lowercased runs of letters and digits.
        radius: Maximum Hamming distance between candidate fingerprints. With the defaults, a window
            exactly at the threshold has a distance of about 7, exceeding 14 once in a thousand.
        broadcast_shingles: Maximum number of benchmark shingles for a broadcast join. Larger
            benchmarks use a shuffle join, with the same result.
    """

    similarity: float = 0.8
    shingle: int = 5
    radius: int = 14
    broadcast_shingles: int = 1_000_000


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """List the items of ``benchmark`` (``item_id``, ``text``) that each document contains.

    A document shorter than an item is treated as one window. An item shorter than a shingle is treated
    as one shingle, so it must occur verbatim. Texts without words, including null and empty ones, match
    nothing. Items with the same words are deduplicated, keeping the smallest id. Ids may be null or
    non-unique, duplicate rows get the same matches, other columns are ignored, and empty input gives
    empty output. Long documents and items are not truncated, and run time scales with their length.

    Returns:
        One row per input row, with ``doc_id`` and ``matches`` sorted by ``item_id``. Each match has the
        item's highest ``similarity`` and ``start``, the word offset of the first matching shingle in the
        earliest window with that similarity.
    """
    best_match = F.max(
        F.struct("similarity", (-F.col("start")).alias("earliness"))
    ).alias("best")
    match = F.struct(
        "item_id", "best.similarity", (-F.col("best.earliness")).alias("start")
    )
    matches_by_doc = (
        _find_matches(docs, benchmark, rules)
        .groupBy(*ROW_KEY, "item_id")
        .agg(best_match)
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_list(match)).alias("matches"))
    )
    return join_results(docs, matches_by_doc).withColumn(
        "matches", F.coalesce("matches", F.array())
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the rows of ``docs`` with no :func:`find_contamination` matches, keeping all columns."""
    contaminated_keys = store(
        _find_matches(docs, benchmark, rules).select(*ROW_KEY).distinct()
    )
    return (
        wrap_with_row_key(docs)
        .join(contaminated_keys, ROW_KEY, "left_anti")
        .select("doc.*")
    )


def within_radius(
    probes: DataFrame, index: DataFrame, on: list[str], radius: int
) -> DataFrame:
    """Join rows with equal ``on`` keys whose ``fingerprint`` values are within Hamming distance ``radius``."""
    masks = [
        mask
        for mask in range(2**_BLOCK_BITS)
        if mask.bit_count() <= radius // _FINGERPRINT_BLOCKS
    ]

    def explode_blocks(rows: DataFrame) -> DataFrame:
        values = [
            F.shiftright("fingerprint", i * _BLOCK_BITS) % 2**_BLOCK_BITS
            for i in range(_FINGERPRINT_BLOCKS)
        ]
        return rows.select("*", F.posexplode(F.array(*values)).alias("block", "value"))

    variants = (
        explode_blocks(index)
        .withColumn("mask", F.explode(F.lit(masks)))
        .withColumn("value", F.col("value").bitwiseXOR(F.col("mask")))
        .withColumnRenamed("fingerprint", "indexed")
    )
    return (
        explode_blocks(probes)
        .join(variants, [*on, "block", "value"])
        .filter(
            F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("indexed"))) <= radius
        )
        .drop("block", "value", "mask", "fingerprint", "indexed")
        .distinct()
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, rules: ContaminationConfig
) -> DataFrame:
    """Find the document windows that are similar to an item and start with one of its shingles."""
    items = store(_build_item_shingles(benchmark, rules.shingle))
    hits = store(_find_shingle_hits(docs, items, rules))
    vote_counts = F.array(
        *(F.sum(votes * F.col("weight")) for votes in _packed_bit_votes())
    ).alias("tallies")
    index = items.groupBy("item", "length").agg(
        vote_counts, F.sum("weight").alias("voters")
    )
    index = index.select("item", "length", _simhash_fingerprint())
    candidates = within_radius(
        _fingerprint_windows(hits, rules.similarity), index, ["length"], rules.radius
    )
    return _compute_similarities(candidates, items, hits).filter(
        F.col("similarity") >= rules.similarity
    )


def _build_item_shingles(benchmark: DataFrame, shingle_size: int) -> DataFrame:
    """Return each distinct ``item``'s shingles, with their frequency (``weight``) and its word count (``length``)."""
    distinct_items = (
        _with_words(benchmark, F.col("item_id"))
        .filter("length > 0")
        .groupBy("words", "length")
        .agg(F.min("item_id").alias("item_id"))
    )
    # xxhash64 ignores the nulls read past the end of an item shorter than a shingle.
    return (
        distinct_items.withColumn("item", F.xxhash64("words"))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), _size("length", shingle_size) - 1))
        )
        .groupBy(
            "item", "item_id", "length", _shingle_hash(shingle_size).alias("shingle")
        )
        .agg(F.count("*").alias("weight"))
    )


def _find_shingle_hits(
    docs: DataFrame, items: DataFrame, rules: ContaminationConfig
) -> DataFrame:
    """Find the positions at which documents contain a benchmark shingle.

    ``length`` and ``size`` are the item's word and shingle counts, and ``width`` is the window width in shingles.
    """
    words_per_shingle = F.collect_set(F.least("length", F.lit(rules.shingle)))
    num_shingles, spans = items.agg(F.count("*"), words_per_shingle).first()
    hash_cols = (
        F.when(F.col("start") + span <= F.col("room"), _shingle_hash(span))
        for span in spans or [1]
    )
    doc_shingles = (
        _with_words(docs, *row_key_columns())
        .withColumnRenamed("length", "room")
        .withColumn("start", F.explode(F.sequence(F.lit(0), "room")))
        .select(
            *ROW_KEY, "room", "start", F.explode(F.array(*hash_cols)).alias("shingle")
        )
    )
    item_lengths = items.groupBy("shingle").agg(
        F.collect_set("length").alias("lengths")
    )
    if num_shingles <= rules.broadcast_shingles:
        matched = doc_shingles.join(F.broadcast(item_lengths), "shingle")
    else:
        matched = join_summary(doc_shingles, item_lengths, "shingle", "inner")
    item_size = _size("length", rules.shingle)
    return (
        matched.distinct()
        .withColumn("length", F.explode("lengths"))
        .withColumns(
            {
                "size": item_size,
                "width": F.least(item_size, _size("room", rules.shingle)),
            }
        )
        .drop("room", "lengths")
    )


def _fingerprint_windows(hits: DataFrame, min_similarity: float) -> DataFrame:
    """Compute the fingerprints of the document windows with enough hits to reach ``min_similarity``."""
    running_window = Window.partitionBy(*ROW_KEY, "length").orderBy("at")
    vote_counts = F.array(
        *(
            F.sum(votes * F.col("sign")).over(running_window)
            for votes in _packed_bit_votes()
        )
    )
    return (
        _explode_sweep_events(
            hits, F.col("start") - F.col("width") + 1, F.col("start") + 1
        )
        .withColumns(
            {"voters": F.sum("sign").over(running_window), "tallies": vote_counts}
        )
        .filter(_jaccard(F.col("voters")) >= min_similarity)
        .select(*ROW_KEY, "length", _simhash_fingerprint())
        .distinct()
    )


def _compute_similarities(
    candidates: DataFrame, items: DataFrame, hits: DataFrame
) -> DataFrame:
    """Compute the exact similarity of each window that starts at a shingle of a candidate item.

    A hit adds to a window's overlap only if it is among the first ``weight`` occurrences of its shingle
    in that window. The start positions of those windows form one interval, so a running sum counts the
    intervals covering each start position.
    """
    pair_key = [*ROW_KEY, "item"]
    occurrence_slot = F.row_number().over(
        Window.partitionBy(*pair_key, "shingle").orderBy("start")
    ) % F.col("weight")
    prev_slot_start = F.lag("start").over(
        Window.partitionBy(*pair_key, "shingle", "turn").orderBy("start")
    )
    running_window = Window.partitionBy(*pair_key).orderBy("at", F.desc("sign"))
    return (
        candidates.join(items, ["item", "length"])
        .join(hits, [*ROW_KEY, "length", "shingle"])
        .repartition(*pair_key)
        .withColumn("turn", occurrence_slot)
        .withColumn(
            "earliest", F.greatest(prev_slot_start, F.col("start") - F.col("width")) + 1
        )
        .transform(_explode_sweep_events, F.col("earliest"), F.col("start"))
        # At an end event the running sum already excludes that interval, so add it back.
        .withColumn("similarity", _jaccard(F.sum("sign").over(running_window) + 1))
        .filter("sign < 0")
    )


def _explode_sweep_events(rows: DataFrame, enters: Column, leaves: Column) -> DataFrame:
    """Explode each row into two sweep-line events (``at``, ``sign``): ``(enters, 1)`` and ``(leaves, -1)``."""
    events = (
        F.struct(pos.alias("at"), F.lit(sign).alias("sign"))
        for pos, sign in ((enters, 1), (leaves, -1))
    )
    return rows.select("*", F.inline(F.array(*events)))


def _with_words(df: DataFrame, *keys: Column) -> DataFrame:
    words = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(r"[\p{L}\p{N}]+"), 0)
    return df.select(*keys, words.alias("words")).withColumn("length", F.size("words"))


def _size(word_count_col: str, shingle_size: int) -> Column:
    return F.greatest(F.col(word_count_col) - shingle_size + 1, F.lit(1))


def _shingle_hash(shingle_size: int) -> Column:
    return F.xxhash64(
        *(F.get("words", F.col("start") + offset) for offset in range(shingle_size))
    )


def _jaccard(overlap: Column) -> Column:
    return F.try_divide(overlap, F.col("size") + F.col("width") - overlap)


def _packed_bit_votes() -> list[Column]:
    """Return a shingle hash's bits as SimHash votes, packed several counters per long."""
    multipliers = [2 ** (i * _COUNTER_BITS) for i in range(_COUNTERS_PER_LONG)]
    return [
        F.expr(
            " + ".join(
                f"getbit(shingle, {first_bit + i}) * {multiplier}L"
                for i, multiplier in enumerate(multipliers)
            )
        )
        for first_bit in range(0, _FINGERPRINT_BLOCKS * _BLOCK_BITS, _COUNTERS_PER_LONG)
    ]


def _simhash_fingerprint() -> Column:
    """Build the fingerprint, setting each bit whose count in ``tallies`` exceeds half the total (``voters``)."""
    counter = f"shiftright(tallies[int(bit / {_COUNTERS_PER_LONG})], bit % {_COUNTERS_PER_LONG} * {_COUNTER_BITS})"
    add_bit = f"(so_far, bit) -> 2 * so_far + int(2 * ({counter} % {2**_COUNTER_BITS}) > voters)"
    return F.expr(
        f"aggregate(sequence(0, {_FINGERPRINT_BLOCKS * _BLOCK_BITS - 1}), 0L, {add_bit}) AS fingerprint"
    )
