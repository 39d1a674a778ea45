"""Jobs that run each operator on a corpus directory and return a compact report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.alignment import (
    align_tokens,
    count_links,
    score_links,
    with_alignment_groups,
)
from fleetpulse.llm.corpus import in_fold, read_corpus
from fleetpulse.llm.decontamination import find_contamination
from fleetpulse.llm.language_id import identify_languages, learn_profiles
from fleetpulse.llm.manifest import build_manifest
from fleetpulse.llm.near_dedup import cluster_near_duplicates
from fleetpulse.llm.neighbours import build_index, search_index
from fleetpulse.llm.packing import pack_pieces
from fleetpulse.llm.retrieval_packing import pack_by_retrieval
from fleetpulse.llm.secrets import KNOWN_PATTERNS, LIVE_KIND, scan_secrets
from fleetpulse.llm.substring_dedup import remove_repeated_words
from fleetpulse.llm.suffix_dedup import remove_repeated_bytes
from fleetpulse.llm.token_counts import count_tokens
from fleetpulse.llm.token_pieces import tokenize_into_pieces
from fleetpulse.llm.toxicity import train_toxicity_model, score_toxicity
from fleetpulse.llm.vocabulary import UnigramVocabulary, resolve_tokenizer_path


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 35-word spans and report each document's removed word count and remaining text hash."""
    return remove_repeated_words(read_corpus(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        _total_span_length().alias("n_removed"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 200-byte spans and report each document's removed byte count and remaining text hash."""
    return remove_repeated_bytes(read_corpus(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        _total_span_length().alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on three of four folds."""
    docs = read_corpus(spark, sf_dir)
    is_held_out = in_fold(2, folds=4)
    predictions_df = identify_languages(docs, learn_profiles(docs.filter(~is_held_out)))
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's full matches as ``kind:start:end`` with counts by kind. The hash excludes live spans."""

    def count_findings(kind: str) -> Column:
        matching_findings = F.filter(
            "findings", lambda finding: finding["kind"] == kind
        )
        return F.size(matching_findings).cast("long").alias(f"n_{kind}")

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return F.array_join(spans, ",")

    pattern_findings = F.filter(
        "findings", lambda finding: finding["kind"] != LIVE_KIND
    )
    return scan_secrets(read_corpus(spark, sf_dir), whole_matches=True).select(
        "doc_id",
        *(count_findings(pattern.kind) for pattern in KNOWN_PATTERNS),
        F.sha2(format_spans(pattern_findings), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        count_findings(LIVE_KIND),
        F.size(F.filter("findings", lambda finding: finding["example"]))
        .cast("long")
        .alias("n_example"),
    )


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using a unigram model with 32,000 scored pieces."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return count_tokens(read_corpus(spark, sf_dir), vocabulary)


def sequence_packing(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into as few 2,048-token sequences as the planner can find and return the layout."""
    return packing_layout(read_corpus(spark, sf_dir), tokenizer_dir)


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the 2,048-token sequences, with a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents containing benchmark items, with the match count and maximum similarity (0 if none)."""
    matches_df = find_contamination(
        read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "benchmark")
    )
    return matches_df.select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").alias("n_items"),
        F.zeroifnull(F.array_max("matches.similarity")).alias("similarity"),
    )


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's toxicity probability using a model trained on four of five folds."""
    docs = read_corpus(spark, sf_dir)
    is_held_out = in_fold(0, folds=5)
    model = train_toxicity_model(
        docs, read_corpus(spark, sf_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    vectors = read_corpus(spark, sf_dir, "embeddings")
    return search_index(build_index(vectors), vectors.filter("vec_id % 100 = 0"))


def near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a similarity threshold of 0.8."""
    return cluster_near_duplicates(read_corpus(spark, sf_dir))


def retrieval_packing(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents with their BM25 neighbours into 1,024-token sequences and return the layout."""
    pieces = pack_by_retrieval(
        read_corpus(spark, sf_dir),
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "score",
    )


def tokenizer_alignment(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two tokenizers and score the links by corpus frequency."""
    tokenizer_paths = (
        resolve_tokenizer_path(name, tokenizer_dir)
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    )
    alignments = align_tokens(read_corpus(spark, sf_dir), *tokenizer_paths)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return with_alignment_groups(
        score_links(alignments, count_links(alignments))
    ).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        digest.alias("groups_sha256"),
    )


def merkle_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's Merkle leaf and inclusion proof, with its source's subroot and the overall root."""
    return build_manifest(read_corpus(spark, sf_dir)).proofs()


def _total_span_length() -> Column:
    return F.expr(
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
    )
