"""Language identification using rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a language or a text. Each text is assigned the language
whose profile has the smallest out-of-place distance to its own. See Cavnar and Trenkle, "N-gram-based
text categorization", 1994.
"""

import sys
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.arrays import flag_changes
from fleetpulse.llm.corpus import text_or_empty
from fleetpulse.llm.tasks import Rows, map_rows, apply_text_udf

Profiles = Mapping[str, Sequence[str]]

UNDETERMINED = "und"

# An n-gram of up to three code points is packed into one integer.
_CODE_POINT_BITS = 21
_CHARS_PER_CHUNK = 2**18
_SPACE = ord(" ")


def learn_profiles(
    docs: DataFrame, size: int = 400, max_languages: int = 2000
) -> Profiles:
    """Return the ``size`` most frequent n-grams of one to three characters for each ``lang``.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time. Ties
    are broken by shorter n-gram first, then by lower code points. More than ``max_languages`` languages
    raise a ``ValueError``, which bounds the data collected to the driver.
    """
    labelled = docs.select(
        F.col("lang").cast("string"), text_or_empty().cast("binary").alias("text")
    ).dropna()
    rank_window = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    profiles = (
        map_rows(labelled, _count_by_language, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= size)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"])
        .take(max_languages + 1)
    )
    if len(profiles) > max_languages:
        raise ValueError(f"lang has more than {max_languages} different values")
    return {lang: [_unpack_ngram(gram) for gram in grams] for lang, grams in profiles}


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Predict the language of each document.

    The prediction is ``und`` with score 0 if the text is null or has no letters, or if ``profiles`` is
    empty. Ties go to the language that sorts first. Ids may be null or non-unique, other columns are
    ignored, long texts are not truncated, and empty input gives empty output.

    Returns:
        One row per input row, with ``doc_id``, ``lang_pred`` and ``score``. The score is 1 minus the
        out-of-place distance normalized by its maximum possible value.
    """
    prediction = apply_text_udf(
        docs.sparkSession,
        _RankTable(profiles).nearest,
        "lang_pred string, score double",
    )
    return docs.select("doc_id", prediction.alias("judged")).select(
        "doc_id", "judged.*"
    )


class _RankTable:
    """Lookup table of each profiled n-gram's rank in each language, with ``size`` marking a missing n-gram."""

    def __init__(self, profiles: Profiles):
        self.languages = sorted(profiles)
        self.size = max(map(len, profiles.values()), default=0)
        packed = [
            [_pack_ngram(gram) for gram in profiles[language]]
            for language in self.languages
        ]
        # 0 is the sentinel for n-grams that are not in any profile.
        self.grams = np.unique(np.concatenate([[0], *packed]).astype(np.int64))
        self.ranks = np.full(
            (len(self.grams), len(packed)), self.size, np.min_scalar_type(self.size)
        )
        for lang_idx, grams in enumerate(packed):
            self.ranks[self.grams.searchsorted(grams), lang_idx] = np.arange(len(grams))

    def nearest(self, text: str) -> tuple[str, float]:
        grams, counts = _count_ngrams(text)
        if not len(grams) or not self.size:
            return UNDETERMINED, 0.0
        # Pack the count and the tie-breaker into one integer sort key, as a plain sort is fastest.
        profile = grams[
            np.sort(np.arange(len(grams)) - counts * len(grams))[: self.size]
            % len(grams)
        ]
        indices = self.grams.searchsorted(profile, "right") - 1
        ranks = self.ranks[indices * (self.grams[indices] == profile)]
        rank_diffs = np.abs(ranks - np.arange(len(profile))[:, None])
        distances = np.where(ranks == self.size, self.size, rank_diffs).sum(axis=0)
        return self.languages[distances.argmin()], 1 - int(distances.min()) / (
            self.size * len(profile)
        )


def _count_by_language(rows: Rows) -> Rows:
    """Count n-grams in per-language batches. Joining texts with spaces is safe, as no n-gram spans two words."""
    buffers: dict[str, list[bytes]] = defaultdict(list)
    buffer_sizes: Counter[str] = Counter()

    def flush(lang: str) -> Rows:
        del buffer_sizes[lang]
        grams, counts = _count_ngrams(
            b" ".join(buffers.pop(lang)).decode(errors="replace")
        )
        return (
            (lang, gram, count) for gram, count in zip(grams.tolist(), counts.tolist())
        )

    buffered_bytes = 0
    for lang, text in rows:
        buffers[lang].append(text)
        buffer_sizes[lang] += len(text) + 1
        buffered_bytes += len(text) + 1
        while buffered_bytes > 16 * _CHARS_PER_CHUNK:
            ((largest_lang, size),) = buffer_sizes.most_common(1)
            buffered_bytes -= size
            yield from flush(largest_lang)
    for lang in list(buffers):
        yield from flush(lang)


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of a text's lowercased, space-padded words, and their counts."""
    padded = f" {text}   "
    grams, counts = _count_chunk_ngrams(padded[: _CHARS_PER_CHUNK + 2])
    for start in range(_CHARS_PER_CHUNK, len(padded) - 2, _CHARS_PER_CHUNK):
        chunk_grams, chunk_counts = _count_chunk_ngrams(
            padded[start : start + _CHARS_PER_CHUNK + 2]
        )
        grams, inverse = np.unique(
            np.concatenate([grams, chunk_grams]), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate([counts, chunk_counts])).astype(
            np.int64
        )
    return grams, counts


def _count_chunk_ngrams(chunk: str) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams that start before the last two characters."""
    codes = _build_lowercase_table()[
        np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
    ]
    is_letter = codes != _SPACE
    unigrams = codes[:-2]
    bigrams = unigrams << _CODE_POINT_BITS | codes[1:-1]
    trigrams = bigrams << _CODE_POINT_BITS | codes[2:]
    grams = np.concatenate(
        [
            unigrams[is_letter[:-2]],
            bigrams[is_letter[:-2] | is_letter[1:-1]],
            trigrams[is_letter[1:-1]],
        ]
    )
    grams.sort()
    run_starts = np.flatnonzero(flag_changes(grams))
    return (
        grams[run_starts],
        np.append(run_starts[1:], len(grams))[: len(run_starts)] - run_starts,
    )


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(char.lower()[0]) if char.isalpha() else _SPACE for char in characters),
        np.int64,
    )


def _pack_ngram(gram: str) -> int:
    return sum(
        ord(char) << _CODE_POINT_BITS * i for i, char in enumerate(reversed(gram))
    )


def _unpack_ngram(gram: int) -> str:
    codes = (
        gram >> _CODE_POINT_BITS * i & (2**_CODE_POINT_BITS - 1) for i in (2, 1, 0)
    )
    return "".join(chr(code) for code in codes if code)
