"""Test each stage of the corpus pipeline."""

import re
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from fleetpulse.llm.corpus import read_corpus, store
from fleetpulse.llm.vocabulary import resolve_tokenizer_path
from tests.llm.support import documents, make_edge_case_rows, random_text, rows_match
from tests.llm.test_toxicity import make_toxic_text


def extract_pieces(sequences):
    """Yield (doc_id, start, ids) for each document piece in the packed sequences."""
    for row in sequences:
        ids = np.frombuffer(row.ids, "<u2")
        assert 0 < len(ids) <= 2048
        yield from zip(row.doc_ids, row.starts, np.split(ids, row.offsets[1:]))


def decode_pieces(pieces):
    """Reassemble and decode the pieces for each doc_id, excluding the trailing EOS token."""
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    tokens = defaultdict(list)
    for doc_id, _, ids in sorted(pieces, key=lambda piece: piece[1]):
        tokens[doc_id] += ids.tolist()
    assert all(ids[-1] == 0 for ids in tokens.values())
    return {
        doc_id: tokenizer.decode(ids[:-1], skip_special_tokens=False)
        for doc_id, ids in tokens.items()
    }


def test_every_stage_takes_effect(spark, sample):
    docs_df = read_corpus(spark, sample)
    outputs = {"raw": {row.doc_id: row for row in docs_df.collect()}}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, sample))
        assert docs_df.dtypes == read_corpus(spark, sample).dtypes
        outputs[name] = {row.doc_id: row for row in docs_df.collect()}
    sequences = corpus_pipeline.STAGES[-1][1](spark, docs_df, sample).collect()

    labels = read_corpus(spark, sample, "labels").collect()
    assert sum(
        (row.doc_id in outputs["toxicity"]) == row.toxic for row in labels
    ) < 0.04 * len(labels)
    texts = [row.text for row in outputs["near_dedup"].values()]
    assert (
        0.75 * len(outputs["toxicity"])
        < len(set(texts))
        == len(texts)
        < len(outputs["toxicity"])
    )
    items = [
        row.text.lower() for row in read_corpus(spark, sample, "benchmark").collect()
    ]
    deduped_rows = outputs["near_dedup"].values()
    contaminated_ids = {
        row.doc_id
        for row in deduped_rows
        if any(item in row.text.lower() for item in items)
    }
    assert (
        contaminated_ids
        and contaminated_ids
        == outputs["near_dedup"].keys() - outputs["decontamination"].keys()
    )
    masked_rows = outputs["secret_scan"].values()
    assert any("[SECRET]" in row.text for row in masked_rows)
    assert all(
        not re.search("[0-9a-f]{24}", row.text) and row.n_chars == len(row.text)
        for row in masked_rows
    )
    assert outputs["decontamination"].keys() == outputs["secret_scan"].keys()
    assert decode_pieces(extract_pieces(sequences)) == {
        row.doc_id: row.text for row in masked_rows
    }


def write_corpus(spark, directory, rows, labels=(), items=()):
    padded_rows = [(*row, None, None, None) for row in rows]
    docs_df = documents(spark, padded_rows, "lang string, source string, n_chars long")
    docs_df.write.parquet(str(directory / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{directory}/labels.parquet"
    )
    spark.createDataFrame(items, "item_id long, text string").write.parquet(
        f"{directory}/benchmark.parquet"
    )
    return str(directory)


def test_edge_case_rows_are_only_deduplicated_with_all_stages_active(spark, tmp_path):
    labelled_rows = [
        (n, make_toxic_text(n) if n % 5 == 0 else random_text(n, 100))
        for n in range(100)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(100)] + [(None, 1), (9000, None)]
    items = [(1, random_text(800, 30)), (2, None), (None, "")]
    # The password is a dummy value, not a real credential.
    injected_rows = [
        (None, make_toxic_text(700)),
        (None, f"See {random_text(800, 30)}."),
        (701, "my password: notreal123"),
    ]
    source = write_corpus(
        spark,
        tmp_path,
        [*make_edge_case_rows(), *labelled_rows, *injected_rows],
        labels,
        items,
    )
    pieces = list(extract_pieces(corpus_pipeline.run(spark, source).collect()))
    expected_ids = [
        9000,
        None,
        None,
        9005,
        9006,
        9006,
        9008,
        9009,
        -(2**63),
        701,
        *(n for n in range(100) if n % 5),
    ]
    assert rows_match(
        [(doc_id,) for doc_id, start, _ in pieces if start == 0], zip(expected_ids)
    )
    texts = decode_pieces(pieces)
    assert (texts[701], texts[9000], texts[9009]) == (
        "my password: [SECRET]",
        "",
        random_text(9009, 60_000),
    )


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
