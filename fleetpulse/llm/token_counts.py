"""Count the tokens of a unigram tokenizer without materializing them.

A unigram tokenizer picks the segmentation with the highest total score. An Aho-Corasick automaton
finds all pieces in a text in order of end position, and the Viterbi recurrence keeps only the best
score and its token count for each position. No lattice or backtracking is needed.
"""

from functools import lru_cache, partial
from itertools import groupby, pairwise
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.chunks import ChunkCache, map_chunks
from fleetpulse.llm.corpus import text_or_empty
from fleetpulse.llm.tasks import Rows, map_rows
from fleetpulse.llm.vocabulary import UnigramVocabulary

# SentencePiece's space symbol, and its penalty for unknown characters relative to the lowest piece score.
_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Count the tokens in each text's highest-scoring segmentation.

    Each text is prefixed with a space and is otherwise not normalized. Scores are summed in double
    precision. Ties between paths to a position are broken by the longest last piece, as in
    SentencePiece and ``tokenizers``. Null or empty texts have no tokens. IDs may be null or
    non-unique, duplicate rows get the same count, other columns are ignored, long texts are not
    truncated, and empty input produces empty output.

    Returns:
        One row per input row with ``doc_id`` and ``n_tokens``.
    """
    texts_df = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).cast("binary"))
    return map_rows(
        texts_df, partial(_count_partition, vocabulary), "doc_id long, n_tokens long"
    )


class ViterbiCounter:
    """Counts tokens for a given unigram vocabulary."""

    def __init__(self, vocabulary: UnigramVocabulary):
        scores = {
            piece.replace(_SPACE_MARK, " "): score
            for piece, score in vocabulary.pieces
            if " " not in piece
        }
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._reach = max(map(len, scores)) + 1
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._byte_fallback = vocabulary.byte_fallback
        self._counts = ChunkCache(
            lambda chunk: self._viterbi(chunk.decode()), pa.int64()
        )

        # Two bytes that are never adjacent within a token mark a boundary in every segmentation.
        known_ascii = [
            byte
            for byte in range(128)
            if vocabulary.byte_fallback or chr(byte) in scores
        ]
        self._apart = np.zeros((256, 256), bool)
        self._apart[known_ascii, :] = self._apart[:, known_ascii] = True
        for pair in {pair for piece in scores for pair in pairwise(piece.encode())}:
            self._apart[pair] = False

    def count(self, rows: Rows) -> Rows:
        """Map (key, UTF-8 text) rows to (key, token count)."""
        prefixed_rows = (
            (key, text and b" " + text.replace(_SPACE_MARK.encode(), b" "))
            for key, text in rows
        )
        for key, counts in map_chunks(prefixed_rows, self._cuts, self._counts):
            yield key, int(counts.to_numpy().sum())

    def _cuts(self, byte_values: np.ndarray) -> np.ndarray:
        return self._apart.take(byte_values[:-1].astype(np.intp) << 8 | byte_values[1:])

    def _viterbi(self, text: str) -> int:
        # Ring buffer of (score, token count, whether the last piece is unknown) for the most recent positions.
        buffer_size = self._reach
        states = [(0.0, 0, False)] * self._reach
        matches_by_end = groupby(self._automaton.iter(text), itemgetter(0))
        match_end, matches = next(matches_by_end, (None, ()))
        for position, character in enumerate(text):
            best, length = None, 0
            if position == match_end:
                # The automaton yields the longest piece first, and only a strictly higher score replaces it.
                for _, (length, score) in matches:
                    prev_state = states[(position + 1 - length) % buffer_size]
                    if best is None or prev_state[0] + score > best[0]:
                        best = prev_state[0] + score, prev_state[1] + 1, False
                match_end, matches = next(matches_by_end, (None, ()))
            if length != 1:
                score, count, prev_is_unknown = states[position % buffer_size]
                if best is None or score + self._unknown_score > best[0]:
                    char_bytes = character.replace(" ", _SPACE_MARK).encode()
                    added_tokens = (
                        len(char_bytes) if self._byte_fallback else not prev_is_unknown
                    )
                    best = score + self._unknown_score, count + added_tokens, True
            states[(position + 1) % buffer_size] = best
        return states[len(text) % buffer_size][1]


# Cache the counter per Python worker so that the token counts of frequent words are reused across tasks.
_get_worker_counter = lru_cache(maxsize=1)(ViterbiCounter)


def _count_partition(vocabulary: UnigramVocabulary, rows: Rows) -> Rows:
    return _get_worker_counter(vocabulary).count(rows)
