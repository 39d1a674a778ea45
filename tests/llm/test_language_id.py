"""Test language profiles against reference n-gram counts and check accuracy on held-out documents."""

from collections import Counter

import pytest

from fleetpulse.llm import queries
from fleetpulse.llm.corpus import read_corpus
from fleetpulse.llm.language_id import identify_languages, learn_profiles
from tests.llm.support import documents, make_edge_case_rows, random_text, rows_match


def build_ngram_profile(text, size):
    words = "".join(
        char.lower() if char.isalpha() else " " for char in text or ""
    ).split()
    counts = Counter(
        f" {word} "[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) + 3 - n)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def nearest(text, profiles, size):
    doc_profile = build_ngram_profile(text, size)
    if not doc_profile:
        return "und", 0.0
    distance, lang = min(
        (
            sum(
                abs(ngrams.index(ngram) - rank) if ngram in ngrams else size
                for rank, ngram in enumerate(doc_profile)
            ),
            lang,
        )
        for lang, ngrams in profiles.items()
    )
    return lang, 1 - distance / (size * len(doc_profile))


def test_profiles_and_distances_match_brute_force(spark):
    alphabets = {"aa": "aeioukl", "bb": "AEYßçrst", "cc": "абвгде"}
    rows = [
        (n, random_text(n, 5 + n, letters), lang)
        for n in range(20)
        for lang, letters in alphabets.items()
    ]
    rows += [(*row, "dd") for row in make_edge_case_rows()] + [
        (50, "qqq www", None),
        (51, "12 ½ -", "ee"),
    ]
    rows += [
        (60, random_text(60, 90, "xyzw"), "tie2"),
        (60, random_text(60, 90, "xyzw"), "tie1"),
    ]
    docs_df = documents(spark, rows, "lang string")
    profiles = learn_profiles(docs_df, size=50)
    assert profiles == {
        lang: build_ngram_profile(
            " ".join(text or "" for _, text, label in rows if label == lang), 50
        )
        for lang in (*alphabets, "dd", "tie1", "tie2")
    }
    expected = ((doc_id, *nearest(text, profiles, 50)) for doc_id, text, _ in rows)
    assert rows_match(identify_languages(docs_df, profiles).collect(), expected)


def test_language_is_undetermined_without_training_data(spark):
    empty_df = documents(spark, [], "lang string")
    assert learn_profiles(empty_df) == {}
    assert identify_languages(empty_df, {"aa": ["a"]}).collect() == []
    assert identify_languages(documents(spark, [(1, "words")]), {}).collect() == [
        (1, "und", 0.0)
    ]


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        learn_profiles(
            documents(spark, [(n, "a", str(n)) for n in range(3)], "lang string"),
            max_languages=2,
        )


def test_held_out_accuracy(spark, sample):
    held_out_df = (
        queries.language_id(spark, sample)
        .filter("held_out")
        .join(read_corpus(spark, sample), "doc_id")
    )
    is_correct = [row.lang == row.lang_pred for row in held_out_df.collect()]
    assert len(is_correct) > 200 and sum(is_correct) / len(is_correct) > 0.95
