"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous stage and writes its own as Parquet to shared
storage, so losing an executor recomputes at most part of one stage.

    spark-submit --conf spark.checkpoint.dir=SCRATCH corpus_pipeline.py --source CORPUS --output FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.corpus import read_corpus
from fleetpulse.llm.decontamination import drop_contaminated
from fleetpulse.llm.near_dedup import drop_near_duplicates
from fleetpulse.llm.packing import pack_sequences
from fleetpulse.llm.secrets import redact_secrets
from fleetpulse.llm.token_pieces import tokenize_into_pieces
from fleetpulse.llm.toxicity import drop_toxic, train_toxicity_model
from fleetpulse.llm.vocabulary import resolve_tokenizer_path
from fleetpulse.session import build_session
from fleetpulse.sources.scratch import resolve_output_folder, scratch_space
from fleetpulse.sources.stored import VersionedFolder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored 0.5 or higher by a toxicity model trained on the corpus labels.

    Nothing is dropped if there are no labels. Null or empty text scores like any text with no toxic
    words, and long text is not truncated. Duplicate rows are kept or dropped together, extra columns
    are preserved, and empty input yields empty output.
    """
    return drop_toxic(
        docs,
        train_toxicity_model(
            read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "labels")
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster of exact and near duplicates.

    Ties are broken by hash, and identical rows collapse to one. Null and blank texts form one cluster,
    and long texts are compared in full. Extra columns are preserved, and empty input yields empty output.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item at any position, regardless of document length.

    Null and empty texts never match, and an empty benchmark drops nothing. Duplicate rows are kept or
    dropped together, extra columns are preserved, and empty input yields empty output.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in the full text of each document and recompute ``n_chars``. No rows are dropped.

    Null text stays null, and overlapping secrets share one mask. Duplicate rows are redacted
    identically, extra columns are preserved, and empty input yields empty output.
    """
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def make_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into sequences of up to 2,048 tokens, with ``ids`` as uint16.

    Null or empty text becomes a single end token, and text longer than a sequence is split. Duplicate
    rows are packed separately, pieces of equal length are interchangeable, extra columns are ignored,
    and empty input yields empty output.
    """
    return pack_sequences(
        tokenize_into_pieces(
            docs, resolve_tokenizer_path("byte_bpe_50k.json"), id_bytes=2
        )
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secret_scan", mask_secrets),
    ("sequence_packing", make_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir`` and return the training sequences.

    Each stage's output is kept under ``<output>/<stage>``, and its scratch tables are deleted.
    """
    docs = read_corpus(spark, sf_dir)
    output = resolve_output_folder(spark, output)
    for name, stage in STAGES:
        with VersionedFolder(
            spark, f"{output}/{name}"
        ).new_version() as version, scratch_space(spark):
            stage(spark, docs, sf_dir).write.parquet(version.path)
        docs = spark.read.parquet(version.path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--source",
        required=True,
        help="the folder with documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="the folder to write every stage's result under"
    )
    options = parser.parse_args()
    run(build_session(), options.source, options.output)
