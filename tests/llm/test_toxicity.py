"""Tests for the toxicity model. All toxic words in this file are synthetic."""

import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetpulse.llm import queries
from fleetpulse.llm.corpus import read_corpus
from fleetpulse.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    train_toxicity_model,
    maximal_segments,
    score_toxicity,
)
from tests.llm.support import (
    documents,
    replace_words,
    make_edge_case_rows,
    random_text,
    rows_match,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def reference_best_segments(scores, lo, hi):
    """Find maximal segments by brute force: take the top-scoring one (shortest on ties), then recurse on both sides."""
    candidates = (
        (sum(scores[a:b]), a - b, a, b)
        for a in range(lo, hi)
        for b in range(a + 1, hi + 1)
    )
    score, _, start, end = max(candidates, default=(0, 0, 0, 0))
    if score <= 0:
        return []
    return [
        *reference_best_segments(scores, lo, start),
        (start, end, score),
        *reference_best_segments(scores, end, hi),
    ]


@given(st.lists(st.integers(-4, 4), max_size=25))
def test_maximal_segments_match_reference(scores):
    assert maximal_segments(np.array(scores, float)) == reference_best_segments(
        scores, 0, len(scores)
    )


def make_toxic_text(seed):
    words = random_text(seed, 100).split()
    for i in random.Random(seed).sample(range(100), 3):
        words[i] = f"Zorg{words[i]}"
    return " ".join(words)


def test_detects_passages_at_any_offset_and_keeps_edge_case_rows(spark):
    rows = [
        (n, make_toxic_text(n) if n % 5 == 0 else random_text(n, 100))
        for n in range(150)
    ] + make_edge_case_rows()
    labels = [(n, int(n % 5 == 0)) for n in range(150)] + [
        (None, 1),
        (1, None),
        (5, 1),
        (9000, 0),
        (777, 1),
    ]
    docs_df = documents(spark, rows)
    model = train_toxicity_model(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))

    long_text = f"😀 {random_text(1, 40_000)} zorgnew ZORGX {random_text(2, 40_000)} zorgy and zorgz."
    (scored_row,) = score_toxicity(documents(spark, [(1, long_text)]), model).collect()
    assert scored_row.score > 0.5
    assert [long_text[start:end] for start, end, *_ in scored_row.passages] == [
        "zorgnew ZORGX",
        "zorgy and zorgz",
    ]

    assert all(0 <= row.score <= 1 for row in score_toxicity(docs_df, model).collect())
    clean_rows = (row for row in docs_df.collect() if "Zorg" not in (row.text or ""))
    assert rows_match(drop_toxic(docs_df, model).collect(), clean_rows)


def learnt(spark, toxic_texts, clean_texts, **options):
    rows = list(enumerate([*toxic_texts, *clean_texts]))
    labels_df = spark.createDataFrame(
        [(n, int(n < len(toxic_texts))) for n, _ in rows], LABELS_SCHEMA
    )
    return train_toxicity_model(documents(spark, rows), labels_df, **options)


def test_log_odds_and_scores_match_exact_word_counts(spark):
    # The two long words differ only after their 16th letter.
    clean_word = "x" * 20 + "nice"
    toxic_word = "x" * 20 + "vile"
    toxic_texts = [
        random_text(n, 60).replace(" ", f" {toxic_word} ", 8) for n in range(20)
    ]
    clean_texts = [
        random_text(n, 60).replace(" ", f" {clean_word} ", 8) for n in range(20, 80)
    ]
    model = learnt(spark, toxic_texts, clean_texts)
    toxic_counts, clean_counts = (
        Counter(" ".join(texts).split()) for texts in (toxic_texts, clean_texts)
    )
    prior = toxic_counts.total() / (toxic_counts.total() + clean_counts.total())
    log_odds = math.log(
        (toxic_counts[toxic_word] + prior)
        / (clean_counts[toxic_word] + 1 - prior)
        * (1 - prior)
        / prior
    )
    assert model.stems == {f"{toxic_word} ": pytest.approx(log_odds)}
    assert model.background == pytest.approx(
        math.log(1 - toxic_counts[toxic_word] / (toxic_counts.total() + 1))
    )

    words = [
        *random_text(500, 9).split(),
        toxic_word.upper(),
        clean_word,
        "and",
        toxic_word,
        *random_text(501, 5).split(),
    ]
    scores = [
        log_odds if word.lower() == toxic_word else model.background for word in words
    ]
    ((start, end, best_score),) = reference_best_segments(scores, 0, len(scores))
    e_value = model.rate * len(words) * math.exp(-best_score)
    evidence = -math.log(-math.expm1(-e_value))
    (scored_row,) = score_toxicity(
        documents(spark, [(1, " ".join(words))]), model
    ).collect()
    span = len(" ".join(words[:start])) + 1, len(" ".join(words[:end]))
    assert [tuple(passage) for passage in scored_row.passages] == [
        pytest.approx((*span, best_score, e_value))
    ]
    logit = model.intercept + model.slope * math.asinh(evidence)
    assert (scored_row.evidence, scored_row.score) == pytest.approx(
        (evidence, 1 / (1 + math.exp(-logit)))
    )


def test_training_uses_texts_with_shared_footer_and_discounts_near_duplicates(spark):
    toxic_words = [f"{prefix}q{suffix}" for prefix in "cfghjp" for suffix in "vwxyz"]
    toxic_texts = [
        f"{random_text(n, 3)} {toxic_words[n % 30]} {random_text(n + 400, 3)} {random_text(0, 200)}"
        for n in range(1, 361)
    ]
    clean_texts = [random_text(n, 200) for n in range(1000, 1200)]
    near_duplicates = [
        replace_words(f"{toxic_words[0]} {random_text(7000, 40)}", n % 40 + 1)
        for n in range(300)
    ]
    model = learnt(spark, toxic_texts + near_duplicates, clean_texts)
    assert (model.word_scores(toxic_words) > 2).all()
    assert (model.word_scores(random_text(7000, 40).split()) < 0).all()
    with pytest.raises(ValueError, match="max_stems"):
        learnt(spark, toxic_texts, clean_texts, max_stems=3)


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    source = str(data_dir / "sf0.001")
    read_corpus(spark, source).write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = read_corpus(spark, source, "labels")
    flipped_df = labels_df.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    scored_rows = queries.toxicity(spark, source).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    scores_after_flip = dict(
        queries.toxicity(spark, str(tmp_path)).select("doc_id", "score").collect()
    )
    assert scores_after_flip == pytest.approx(
        {row.doc_id: row.score for row in scored_rows}
    )


def test_training_without_both_classes_returns_default_model(spark):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    for labels in ([], [(1, 1)], [(1, 0), (2, 1)]):
        assert (
            train_toxicity_model(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
            == ToxicityModel()
        )
    assert [
        row.score for row in score_toxicity(docs_df, ToxicityModel()).collect()
    ] == [0, 0]
    assert score_toxicity(documents(spark, []), ToxicityModel()).collect() == []


def test_predicts_base_rate_when_no_word_is_predictive(spark):
    docs_df = documents(spark, [(n, random_text(n, 20)) for n in range(40)])
    model = train_toxicity_model(
        docs_df,
        spark.createDataFrame([(n, int(n < 10)) for n in range(40)], LABELS_SCHEMA),
    )
    assert not model.stems and abs(model.judge("anything")[0] - 0.25) < 0.01


def test_held_out_precision_and_recall(spark, large_sample):
    held_out_df = queries.toxicity(spark, large_sample).filter("held_out")
    rows = held_out_df.join(
        read_corpus(spark, large_sample, "labels"), "doc_id"
    ).collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives / sum(row.predicted for row in rows) > 0.9
    assert true_positives / sum(row.toxic for row in rows) > 0.85
