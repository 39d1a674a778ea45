"""Audit the measure labels that determine a bus adapter's sensor type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.classification import classify_measure_type
from fleetpulse.functions.documents import parse_measures
from fleetpulse.operators.hierarchy import get_adapter_positions
from fleetpulse.settings import DEFAULTS, Settings
from fleetpulse.sources.snapshot import read_tables


def measure_label_catalog(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every bus adapter measure label with its usage counts and keyword-based sensor type.

    Frequent labels of type "other" indicate a missing keyword. Labels with high ``uses`` but low
    ``first_uses`` are underrepresented in the report, which classifies a position by its first measure only.
    """
    return (
        get_adapter_positions(read_tables(spark, source, "positions", "lookups"))
        .select(
            "position_id",
            F.posexplode(parse_measures(F.col("details"))).alias("place", "measure"),
        )
        .select("position_id", "place", "measure.label")
        .filter("label IS NOT NULL")
        .groupBy("label")
        .agg(
            classify_measure_type(F.col("label"), settings).alias("sensor_type"),
            F.count("*").alias("uses"),
            F.count_if(F.col("place") == 0).alias("first_uses"),
            F.count_distinct("position_id").alias("positions"),
        )
    )
