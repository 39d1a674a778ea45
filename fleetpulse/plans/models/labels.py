"""Predict sensor types for labels that the keyword rules do not match."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.classification import classify_measure_type
from fleetpulse.functions.documents import parse_first_measure
from fleetpulse.operators.hierarchy import get_adapter_positions
from fleetpulse.settings import DEFAULTS, Settings
from fleetpulse.sources.scratch import materialize_with_metrics
from fleetpulse.sources.snapshot import read_tables

# Portuguese accented characters and their unaccented equivalents.
_ACCENTED_CHARS = "áàâãéêíóôõúüç"
_UNACCENTED_CHARS = "aaaaeeiooouuc"


def measure_label_model(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest a type for every bus adapter, training on the labels that the keyword rules classify.

    Naive Bayes on character trigrams and the unit generalizes the rules to labels with missing
    accents, typos or different wording. 20% of positions are ``held_out`` for evaluation.
    """
    training_filter = ~F.col("held_out") & (
        F.col("rule_type") != settings.labels.other_type
    )
    positions, metrics = materialize_with_metrics(
        get_adapter_positions(read_tables(spark, source, "positions", "lookups"))
        .select("position_id", F.inline(F.array(parse_first_measure(F.col("details")))))
        .filter("label IS NOT NULL")
        .withColumn("rule_type", classify_measure_type(F.col("label"), settings))
        .withColumn("held_out", F.col("position_id") % 5 == 0),
        types=F.collect_set(F.when(training_filter, F.col("rule_type"))),
    )
    suggested_type = F.lit(None).cast("string")
    if metrics["types"]:
        classes = F.lit(sorted(metrics["types"]))
        positions = positions.withColumns(
            {
                "terms": _tokenize_label(F.col("label"), F.col("unit")),
                "target": F.array_position(classes, F.col("rule_type")) - 1,
            }
        )
        stages = [
            HashingTF(
                inputCol="terms", outputCol="features", numFeatures=2**14, binary=True
            ),
            NaiveBayes(labelCol="target", smoothing=0.1),
        ]
        positions = (
            Pipeline(stages=stages)
            .fit(positions.filter(training_filter))
            .transform(positions)
        )
        suggested_type = F.get(classes, F.col("prediction").cast("int"))
    return positions.select(
        "position_id",
        "label",
        "rule_type",
        "held_out",
        suggested_type.alias("suggested_type"),
    )


def _tokenize_label(label: Column, unit: Column) -> Column:
    """Return the character trigrams of the lowercased, accent-stripped label, plus a unit token."""
    normalized = F.translate(
        F.regexp_replace(F.lower(label), r"\p{M}", ""),
        _ACCENTED_CHARS,
        _UNACCENTED_CHARS,
    )
    trigrams = F.regexp_extract_all(
        F.concat(F.lit(" "), normalized, F.lit(" ")), F.lit("(?s)(?=(...))."), 1
    )
    return F.array_append(trigrams, F.concat_ws("", F.lit("unit="), unit))
