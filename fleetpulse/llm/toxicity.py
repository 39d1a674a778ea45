"""Detect toxic passages as maximal scoring segments.

Each word is scored by its log-odds of coming from a toxic rather than a clean document, so harmless
words score slightly below zero. A single linear scan finds all maximal scoring segments (Ruzzo and
Tompa, ISMB 1999). The top scores of clean text follow an extreme value distribution, which gives the
significance of one segment, or of several jointly, for a given text length (Karlin and Altschul,
PNAS 1990 and 1993).
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import numpy as np
from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.arrays import shingle_hashes
from fleetpulse.llm.corpus import store, text_or_empty
from fleetpulse.llm.tasks import Rows, map_rows, apply_text_udf

_WORD_PATTERN = re.compile(r"\w+")

# A stem is either a whole lowercase word followed by a space, or a word prefix up to this length.
_MAX_STEM_LENGTH = 16
# Pseudo-count of the Dirichlet prior that a stem is equally frequent in both classes.
_PRIOR = 1.0
# Smaller log-odds reflect differences in topic or language and would accumulate over a long text.
_MIN_LOG_ODDS = 2.0
# Shingle size: a repeated run of this many words is treated as duplicate text.
_PASSAGE_WORDS = 5
_SKETCH_SHINGLES = 4
_WORDS_PER_FLUSH = 500_000

_SCORE_SCHEMA = (
    "score double, evidence double,"
    " passages array<struct<start: long, end: long, log_odds: double, e_value: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores and calibration parameters. The default model is untrained and scores every text 0.

    Attributes:
        stems: Maps each stem to the log-odds of the words that start with it.
        background: The log-odds of all other words.
        rate: The Karlin-Altschul K parameter: ``n`` clean words contain about ``rate * n * exp(-s)``
            segments that score ``s`` or more. The lambda parameter is 1 for log-odds scores.
        significance: A segment is reported as a passage if that expected count, its E-value, is
            below this threshold.
        slope, intercept: Logistic regression coefficients that map ``asinh(evidence)`` to a probability.
    """

    stems: Mapping[str, float] = field(default_factory=dict)
    background: float = 0.0
    rate: float = 1.0
    significance: float = 0.05
    slope: float = 0.0
    intercept: float = -math.inf

    def judge(
        self, text: str
    ) -> tuple[float, float, list[tuple[int, int, float, float]]]:
        """Return the text's toxicity probability, the evidence in nats, and the significant passages."""
        words = _WORD_PATTERN.findall(text)
        scores = self.word_scores(words)
        null_mode = math.log(self.rate * max(len(words), 1))
        segments = maximal_segments(scores)
        passages = [
            segment
            for segment in segments
            if null_mode - segment[2] < math.log(self.significance)
        ]
        if passages:
            evidence = _sum_statistic([score - null_mode for _, _, score in passages])
        else:
            evidence = max(
                (_gumbel_surprisal(score - null_mode) for _, _, score in segments),
                default=0.0,
            )
        spans = (
            [match.span() for match in _WORD_PATTERN.finditer(text)] if passages else []
        )
        return (
            float(_sigmoid(self.intercept + self.slope * math.asinh(evidence))),
            evidence,
            [
                (spans[i][0], spans[j - 1][1], score, math.exp(null_mode - score))
                for i, j, score in passages
            ],
        )

    def word_scores(self, words: Sequence[str]) -> np.ndarray:
        """Return each word's log-odds: that of its matching stem, or ``background`` if there is none."""
        scores = np.full(len(words), self.background)
        padded_text = f" {' '.join(words).lower()} "
        word_index = offset = 0
        for end, stem in self._stem_finder.iter(padded_text) if self.stems else ():
            word_index = word_index + padded_text.count(" ", offset, end - len(stem))
            offset = end - len(stem)
            scores[word_index] = self.stems[stem]
        return scores

    @cached_property
    def _stem_finder(self) -> Automaton:
        automaton = Automaton()
        for stem in self.stems:
            automaton.add_word(f" {stem}", stem)
        automaton.make_automaton()
        return automaton


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 20_000,
    max_stems: int = 100_000,
) -> ToxicityModel:
    """Fit a model to the documents labeled in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Trains on the full text of at most ``max_labels`` IDs, sampled by hash. Passages already seen in
    the same document or a similar one are skipped when counting words, since duplicates add no
    evidence. Null IDs and labels are ignored, and an ID with both labels is treated as toxic. If
    either class has no words, returns the default model, which scores every text 0.

    Raises:
        ValueError: If there are more than ``max_stems`` candidate stems. The limit exists because
            the model is shipped to every task.
    """
    examples = store(_sample_labeled_examples(docs, labels, max_labels))
    counts = map_rows(
        _group_similar_examples(examples),
        _count_tokens,
        "token string, toxic long, clean long",
    )
    counts = store(counts.groupBy("token").agg(*_class_sums()))
    toxic_total, clean_total = counts.agg(*_class_sums()).first()
    if not toxic_total or not clean_total:
        return ToxicityModel()

    candidates = _stem_candidates(counts, toxic_total, clean_total).take(max_stems + 1)
    if len(candidates) > max_stems:
        raise ValueError(
            f"the labels give more than {max_stems} stems; raise max_stems"
        )
    stems = _select_stems(candidates)
    toxic_fraction = sum(stem.toxic for stem in stems) / (toxic_total + _PRIOR)
    clean_fraction = sum(stem.clean for stem in stems) / (clean_total + _PRIOR)
    background = math.log((1 - toxic_fraction) / (1 - clean_fraction))
    # Scores form a random walk with negative drift and rare positive jumps, so the
    # Cramér-Lundberg approximation gives K in closed form.
    clean_drift = (
        -background - sum(stem.clean * stem.log_odds for stem in stems) / clean_total
    )
    toxic_drift = (
        background + sum(stem.toxic * stem.log_odds for stem in stems) / toxic_total
    )
    rate = (
        min(clean_drift**2 / toxic_drift, 1.0)
        if clean_drift > 0 and toxic_drift > 0
        else 1.0
    )
    model = ToxicityModel(
        {stem.stem: stem.log_odds for stem in stems}, background, rate
    )

    evidence_bin = F.round(F.asinh(_score_column(examples, model)["evidence"]), 2)
    histogram = examples.groupBy(evidence_bin, "toxic").agg(
        F.count_distinct(F.xxhash64("text"))
    )
    slope, intercept = _fit_logistic(np.array(histogram.collect(), float))
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each document for toxicity.

    Null or empty text is scored like any other text with no evidence. IDs may be null or non-unique,
    duplicate rows get the same score, other columns are ignored, long texts are not truncated, and
    empty input yields empty output.

    Returns:
        One row per input row: ``doc_id``, ``score`` (the toxicity probability), ``evidence`` (the
        negative log probability that clean text scores at least as high) and ``passages``, each with
        ``start`` and ``end`` in code points, ``log_odds`` and ``e_value``.
    """
    return docs.select("doc_id", _score_column(docs, model).alias("judged")).select(
        "doc_id", "judged.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold`` in :func:`score_toxicity`, preserving all columns."""
    return docs.filter(_score_column(docs, model)["score"] < threshold)


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return all maximal scoring segments as (start, end, score), left to right. Ties are not merged."""
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    # Each entry holds the start, the end, the prefix sums at both, and the index of the nearest
    # earlier segment with a lower starting prefix sum.
    stack: list[tuple[int, int, float, float, int]] = []
    for start in np.flatnonzero(scores > 0).tolist():
        end, low, high, prev = (
            start + 1,
            float(prefix_sums[start]),
            float(prefix_sums[start + 1]),
            len(stack) - 1,
        )
        while True:
            while prev >= 0 and stack[prev][2] >= low:
                prev = stack[prev][4]
            if prev < 0 or stack[prev][3] >= high:
                break
            merged = stack[prev]
            del stack[prev:]
            start, _, low, _, prev = merged
        stack.append((start, end, low, high, prev))
    return [(start, end, high - low) for start, end, low, high, _ in stack]


def _gumbel_surprisal(excess: float) -> float:
    """Return the negative log Gumbel tail probability of a top segment score ``excess`` above the mode."""
    return excess if excess > 30 else abs(math.log(-math.expm1(-math.exp(-excess))))


def _sum_statistic(excesses: Sequence[float]) -> float:
    """Return the maximum, over all k, of the joint surprisal of the top k segments."""
    best, *others = sorted(excesses, reverse=True)
    max_surprisal = _gumbel_surprisal(best)
    total = best
    for count, excess in enumerate(others, start=2):
        total += excess
        joint_surprisal = (
            total
            - (count - 1) * math.log(total)
            + math.lgamma(count + 1)
            + math.lgamma(count)
        )
        max_surprisal = max(max_surprisal, joint_surprisal)
    return max_surprisal


def _score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    # Copy the model so that the automaton cached on the driver is not serialized with the UDF.
    return apply_text_udf(docs.sparkSession, replace(model).judge, _SCORE_SCHEMA)


def _sample_labeled_examples(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    sampled_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_labels)
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn(
            "sketch", apply_text_udf(docs.sparkSession, _minhash_sketch, "array<long>")
        )
        .select("toxic", "sketch", F.col("text").cast("binary"))
    )


def _minhash_sketch(text: str) -> np.ndarray:
    """Return the smallest shingle hashes of the text. Near-duplicates share most of them."""
    words = text.encode().split()
    return np.sort(
        shingle_hashes(words, min(_PASSAGE_WORDS, len(words))).view(np.int64)
    )[:_SKETCH_SHINGLES].copy()


def _group_similar_examples(examples: DataFrame) -> DataFrame:
    """Co-locate similar texts by partitioning on the label and the most common shingle in each sketch."""
    doc_frequency = F.count("*").over(Window.partitionBy("shingle"))
    sketch_clusters = (
        examples.select("sketch", F.explode("sketch").alias("shingle"))
        .withColumn("holders", doc_frequency)
        .groupBy("sketch")
        .agg(F.max(F.struct("holders", "shingle"))["shingle"].alias("family"))
    )
    clustered = examples.join(sketch_clusters, "sketch").select(
        "toxic", "family", "text"
    )
    return clustered.repartition("toxic", "family").sortWithinPartitions(
        clustered.columns
    )


def _iter_deduplicated_words(text: bytes, seen: set[int]) -> Iterator[str]:
    """Yield the words that neither start nor end a shingle in ``seen``, adding this text's shingles to it."""
    words = (
        " ".join(_WORD_PATTERN.findall(text.decode(errors="replace"))).lower().split()
    )
    padding = [b""] * (_PASSAGE_WORDS - 1)
    shingles = shingle_hashes(
        [*padding, *map(str.encode, words), *padding], _PASSAGE_WORDS
    ).tolist()
    for word, left_shingle, right_shingle in zip(
        words, shingles, shingles[_PASSAGE_WORDS - 1 :]
    ):
        if left_shingle not in seen and right_shingle not in seen:
            yield word
        seen.add(left_shingle)
    seen.update(shingles[len(words) :])


def _count_tokens(rows: Rows) -> Rows:
    clean, toxic = counts_by_label = Counter(), Counter()

    def flush_counts() -> Rows:
        yield from (
            (f"{word} ", toxic[word], clean[word])
            for word in toxic.keys() | clean.keys()
        )
        toxic.clear()
        clean.clear()

    for (label, _), cluster_rows in groupby(rows, itemgetter(0, 1)):
        seen = set()
        for *_, text in cluster_rows:
            counts_by_label[label].update(_iter_deduplicated_words(text, seen))
        if len(toxic) + len(clean) > _WORDS_PER_FLUSH:
            yield from flush_counts()
    yield from flush_counts()


def _class_sums() -> list[Column]:
    return [F.sum(label).alias(label) for label in ("toxic", "clean")]


def _stem_candidates(
    counts: DataFrame, toxic_total: int, clean_total: int
) -> DataFrame:
    """Return the toxic stems whose log-likelihood gain exceeds a complexity penalty, highest gain first."""
    base_rate = toxic_total / (toxic_total + clean_total)
    smoothed_rate = (F.col("toxic") + _PRIOR * base_rate) / (
        F.col("toxic") + F.col("clean") + _PRIOR
    )
    toxic_log_ratio = F.log(smoothed_rate / base_rate)
    clean_log_ratio = F.log((1 - smoothed_rate) / (1 - base_rate))
    gain = (
        F.col("toxic") * toxic_log_ratio
        + F.col("clean") * clean_log_ratio
        - math.log(toxic_total + clean_total)
    )
    prefix_lengths = F.sequence(
        F.lit(1), F.least(F.length("token"), F.lit(_MAX_STEM_LENGTH))
    )
    return (
        counts.withColumn(
            "length",
            F.explode(F.array_union(prefix_lengths, F.array(F.length("token")))),
        )
        .groupBy(F.left("token", "length").alias("stem"))
        .agg(*_class_sums())
        .withColumns({"log_odds": toxic_log_ratio - clean_log_ratio, "gain": gain})
        .filter((F.col("log_odds") >= _MIN_LOG_ODDS) & (F.col("gain") > 0))
        .orderBy(F.desc("gain"), "stem")
    )


def _select_stems(candidates: Sequence) -> list:
    """Select a prefix-free set of stems. A stem replaces its extensions only if it exceeds their total gain."""
    selected = []
    for candidate in sorted(candidates, key=lambda row: row.stem, reverse=True):
        extensions = []
        while selected and selected[-1].stem.startswith(candidate.stem):
            extensions.append(selected.pop())
        selected += (
            extensions
            if sum(row.gain for row in extensions) >= candidate.gain
            else [candidate]
        )
    return selected


def _sigmoid(logit: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logit / 2)


def _fit_logistic(histogram: np.ndarray) -> tuple[float, float]:
    """Fit slope and intercept to (value, label, count) rows by Newton's method with weak L2 regularization."""
    values, labels, counts = histogram.T
    features = np.stack([values, np.ones_like(values)])
    weights = np.zeros(2)
    ridge = np.diag([0.1, 0.01])
    for _ in range(50):
        predicted = _sigmoid(weights @ features)
        gradient = features @ (counts * (predicted - labels)) + ridge @ weights
        hessian = (features * counts * predicted * (1 - predicted)) @ features.T + ridge
        weights -= np.linalg.solve(hessian, gradient)
    return float(weights[0]), float(weights[1])
