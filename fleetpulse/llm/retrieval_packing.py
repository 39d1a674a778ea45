"""Pack related documents into the same training sequence using lexical retrieval.

The first document in a sequence is its *seed*. A BM25 index ranks the unused documents against the seed's
terms, and the top matches are appended in order. A document that overflows is split, and its remainder seeds
the next sequence (based on Zhao et al., "Analysing the impact of sequence composition", ACL 2024).

The algorithm is sequential, so the corpus is partitioned into bounded shards, each with its own index. A
document's shard key is one of its terms, sampled by weighted MinHash. The probability that two documents
share a shard therefore approximates their weighted term overlap, regardless of the number of shards.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from struct import pack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.arrays import GOLDEN_RATIO_64, mix64
from fleetpulse.llm.bm25 import (
    NUM_TERM_BUCKETS,
    InvertedIndex,
    Postings,
    CorpusStatistics,
    compute_corpus_statistics,
)
from fleetpulse.llm.chunks import ROW_OVERHEAD_BYTES, batch_by_size
from fleetpulse.llm.corpus import text_bytes
from fleetpulse.llm.tasks import Rows, map_rows, apply_arrow_udf
from fleetpulse.llm.token_pieces import ID_BYTES, get_worker_encoder

_PIECE_SCHEMA = """
    doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, score double,
    ids binary"""

# A sequence id stores the shard in the high bits and the index within the shard in the low bits.
_SHARD_SHIFT = 32
# Frequent terms are salted so that one key's documents fill at most this fraction of a shard.
_MAX_GROUP_FRACTION = 0.25
# Limits the work lost when an executor fails, even if the session has few shuffle partitions.
_SHARDS_PER_TASK = 64


@dataclass(frozen=True)
class RetrievalPackingConfig:
    """Sequence and shard settings for retrieval packing.

    Attributes:
        capacity: Tokens per sequence.
        end_id: Id of the end-of-document token appended to every document.
        shard_bytes: Target text size per shard. Larger shards give closer neighbours, but search
            cost grows proportionally.
    """

    capacity: int = 1024
    end_id: int = 0
    shard_bytes: int = 2**21


class Piece(NamedTuple):
    """A document slice. ``document`` is its document's index in the shard, ``place`` its first token's position."""

    document: int
    start: int
    length: int
    place: int
    score: float | None


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer: Path | str,
    packing: RetrievalPackingConfig = RetrievalPackingConfig(),
) -> DataFrame:
    """Tokenize each text with a ``tokenizers`` JSON file and pack it with its lexical neighbours.

    Every token belongs to exactly one piece, and only a shard's last sequence can be partially filled. A null
    or empty text yields just the end token, and a long text spans as many sequences as needed. Ties are
    broken by a hash of id and text, so the result is independent of input partitioning.
    Ids may be null or non-unique, other columns are ignored, and empty input gives empty output. Duplicate
    rows are all packed and rank as each other's closest neighbours, so deduplicate first.

    Returns:
        One row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
        ``sequence_id``, ``offset`` (contiguous from 0), ``score`` (BM25 against the seed; null for the seed)
        and ``ids`` as little-endian unsigned 32-bit integers. Use ``assemble_sequences`` to concatenate them.
    """
    spark = docs.sparkSession
    stats = compute_corpus_statistics(docs)
    num_shards = max(
        math.ceil(
            (stats.size + ROW_OVERHEAD_BYTES * stats.documents) / packing.shard_bytes
        ),
        1,
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(
        min(num_shards, shuffle_partitions), math.ceil(num_shards / _SHARDS_PER_TASK)
    )
    broadcast_stats = spark.sparkContext.broadcast(stats)
    texts_df = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    sharded_df = (
        texts_df.withColumn("draw", F.xxhash64("doc_id", "text"))
        .withColumn(
            "shard",
            apply_arrow_udf(
                spark,
                partial(_assign_shards, broadcast_stats, num_shards),
                "long",
                "text",
                "draw",
            ),
        )
        .repartitionById(num_tasks, (F.col("shard") % num_tasks).cast("int"))
        .sortWithinPartitions("shard", "draw")
        .select("shard", "doc_id", "text")
    )
    tokenizer_json = Path(tokenizer).read_text(encoding="utf-8")
    return map_rows(
        sharded_df,
        partial(_pack_shards, tokenizer_json, broadcast_stats, packing),
        _PIECE_SCHEMA,
    )


def fill_sequences(
    lengths: Sequence[int], index: InvertedIndex, capacity: int
) -> Iterator[Piece]:
    """Greedily fill each sequence with the unused documents in the shard that best match its seed."""
    penalty, position = np.zeros(len(lengths)), 0
    seed, scores = 0, None
    for _ in lengths:
        if position % capacity:
            scores = index.scores(seed) if scores is None else scores
            doc_idx = int((scores + penalty).argmax())
            score = float(scores[doc_idx])
        else:
            doc_idx = int(penalty.argmax())
        penalty[doc_idx], start = -np.inf, 0
        while start < lengths[doc_idx]:
            if not position % capacity:
                seed, scores, score = doc_idx, None, None
            length = min(lengths[doc_idx] - start, capacity - position % capacity)
            yield Piece(doc_idx, start, length, position, score)
            start = start + length
            position = position + length


def _assign_shards(
    shared: Broadcast[CorpusStatistics], shards: int, texts: pa.Array, draws: pa.Array
) -> np.ndarray:
    """Assign each text to a shard by sampling one of its terms with weighted MinHash."""
    stats = shared.value
    draws = draws.to_numpy().view(np.uint64)
    postings = Postings.of(texts.to_pylist())
    term_hashes = (mix64(postings.terms.view(np.uint64) + GOLDEN_RATIO_64) >> 11) + 0.5
    weighted_hashes = -np.log(term_hashes / 2**53) / stats.weights(postings)
    # Positive floats sort in the same order as their bit patterns, so the low bits can store the term.
    packed_hashes = weighted_hashes.view(np.int64) & -NUM_TERM_BUCKETS | postings.terms
    is_shared_term = stats.frequencies[postings.terms] > 1
    sentinel = np.iinfo(np.int64).max
    min_hashes = np.full(len(texts), sentinel)
    np.minimum.at(
        min_hashes, postings.texts[is_shared_term], packed_hashes[is_shared_term]
    )

    # Document frequency bounds how many documents can sample a term, so it sets the number of salts.
    terms = min_hashes % NUM_TERM_BUCKETS
    max_group_size = max(_MAX_GROUP_FRACTION * stats.documents / shards, 2)
    num_salts = (
        np.ceil(stats.frequencies[terms] / max_group_size).clip(1).astype(np.uint64)
    )
    shard_keys = np.where(
        min_hashes == sentinel,
        draws,
        terms.view(np.uint64) + draws % num_salts * NUM_TERM_BUCKETS,
    )
    return (mix64(shard_keys) % shards).view(np.int64)


def _pack_shards(
    definition: str,
    shared: Broadcast[CorpusStatistics],
    packing: RetrievalPackingConfig,
    rows: Rows,
) -> Rows:
    end_token = pack("<I", packing.end_id)
    for shard, group in groupby(rows, itemgetter(0)):
        sequence_id = (shard << _SHARD_SHIFT) - 1
        # Random skew or a heavily duplicated row can make a shard oversized, so pack it in batches.
        for batch in batch_by_size((row[1:] for row in group), 2 * packing.shard_bytes):
            token_ids = [
                encoded + end_token
                for _, encoded in get_worker_encoder(definition).encode(batch)
            ]
            lengths = [len(encoded) // ID_BYTES for encoded in token_ids]
            first_sequence_id = sequence_id + 1
            index = InvertedIndex([text for _, text in batch], shared.value)
            for doc_idx, start, length, position, score in fill_sequences(
                lengths, index, packing.capacity
            ):
                sequence_id = first_sequence_id + position // packing.capacity
                offset = position % packing.capacity
                piece_ids = token_ids[doc_idx][
                    start * ID_BYTES : (start + length) * ID_BYTES
                ]
                yield batch[doc_idx][0], start, length, lengths[
                    doc_idx
                ], sequence_id, offset, score, piece_ids
