"""Attribute weak signal strength to sensors or gateways.

This is ridge regression with one coefficient per device. MLlib would hold all coefficients in one
machine's memory, so the normal equations are solved with the coefficients as DataFrame rows instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators.joins import join_summary
from fleetpulse.operators.linear_systems import solve_linear_system
from fleetpulse.operators.reports import IS_DAILY, with_fields
from fleetpulse.sources.scratch import materialize, materialize_with_metrics
from fleetpulse.sources.snapshot import read_table

# Best accuracy any solver can reach in double precision, relative to the largest value.
_RELATIVE_PRECISION = 1e-14


def signal_effects(
    spark: SparkSession, source: str, tolerance: float = 1e-6
) -> DataFrame:
    """Decompose RSSI into per-sensor and per-gateway effects to identify which device to relocate.

    ``adjusted_rssi`` is the RSSI, to within ``tolerance`` dBm, that a device would have if paired
    with an average device. Estimates for devices with few pairs are shrunk toward the fleet mean.
    """
    reports = read_table(spark, source, "endpoint_summaries")
    pairs, metrics = materialize_with_metrics(
        with_fields(reports, "sensor", "report_type", "gateway_id", "dbm")
        .filter(f"{IS_DAILY} AND gateway_id IS NOT NULL AND dbm IS NOT NULL")
        .select("summary_id", "sensor", F.col("gateway_id").alias("gateway"), "dbm")
        .distinct()
        .groupBy("sensor", "gateway")
        .agg(F.avg("dbm").alias("dbm")),
        mean=F.avg("dbm"),
        weakest=F.min("dbm"),
    )
    # Scaling prevents the solver's sums of squares from overflowing when a sensor sends an extreme value.
    mean = metrics["mean"] or 0.0
    scale = -(metrics["weakest"] or -1.0)
    effects = fit_device_effects(
        pairs.withColumn("value", (F.col("dbm") - mean) / scale),
        max(tolerance / scale, _RELATIVE_PRECISION),
    )
    return effects.withColumn("adjusted_rssi", mean + scale * F.col("effect")).drop(
        "effect"
    )


def fit_device_effects(pairs: DataFrame, tolerance: float) -> DataFrame:
    """Fit device effects by minimizing ``sum((value - sensor effect - gateway effect)^2) + sum(effect^2)``.

    ``pairs`` has one row per ``(sensor, gateway)`` with a ``value``, and is read several times.
    Returns ``(kind, device_id, pairs, effect)``. The normal equations are diagonally dominant by a
    margin of at least 1, so the error of each effect is bounded by the largest residual.
    """
    equations, couplings = _build_normal_equations(pairs)
    gateway_effects = solve_linear_system(equations, couplings, tolerance).filter(
        "unknown.kind = 'gateway'"
    )
    joined = pairs.join(
        gateway_effects.selectExpr("unknown.device_id AS gateway", "solution"),
        "gateway",
    )
    effect_exprs = {
        "gateway": "max(solution)",
        "sensor": "sum(value - solution) / (count(*) + 1)",
    }
    gateways, sensors = (
        joined.groupBy(F.lit(kind).alias("kind"), F.col(kind).alias("device_id")).agg(
            F.count("*").alias("pairs"), F.expr(effect_expr).alias("effect")
        )
        for kind, effect_expr in effect_exprs.items()
    )
    return gateways.union(sensors)


def _build_normal_equations(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the equations and couplings for all gateways and for sensors with more than two gateways.

    Given the gateway effects, a sensor's effect is ``sum(value - gateway effect) / (degree + 1)``.
    The remaining sensors, which are the vast majority, are eliminated by substitution. Each couples
    at most one pair of gateways, leaving a much smaller system that converges faster.
    """
    sensor_stats = pairs.groupBy("sensor").agg(
        F.count("*").alias("degree"),
        F.sum("value").alias("total"),
        F.min("gateway").alias("first"),
        F.max("gateway").alias("last"),
    )
    edges = materialize(join_summary(pairs, sensor_stats, "sensor"))
    is_high_degree = F.col("degree") > 2
    elimination_factor = F.when(is_high_degree, 0.0).otherwise(
        1 / (F.col("degree") + 1)
    )
    gateway_key = _device_key("gateway", F.col("gateway"))
    sensor_key = _device_key("sensor", F.col("sensor"))
    other_gateway_key = _device_key(
        "gateway", F.expr("if(gateway = first, last, first)")
    )

    equations = (
        edges.select(
            gateway_key,
            1 - elimination_factor,
            F.col("value") - elimination_factor * F.col("total"),
        )
        .union(edges.filter(is_high_degree).select(sensor_key, F.lit(1.0), "value"))
        .toDF("unknown", "diagonal", "target")
        .groupBy("unknown")
        .agg((1 + F.sum("diagonal")).alias("diagonal"), F.sum("target").alias("target"))
    )
    couplings = (
        edges.filter("degree = 2")
        .select(gateway_key, other_gateway_key, -elimination_factor)
        .union(edges.filter(is_high_degree).select(gateway_key, sensor_key, F.lit(1.0)))
        .union(edges.filter(is_high_degree).select(sensor_key, gateway_key, F.lit(1.0)))
        .toDF("unknown", "other", "weight")
        .groupBy("unknown", "other")
        .agg(F.sum("weight").alias("weight"))
    )
    return equations, couplings


def _device_key(kind: str, device_id: Column) -> Column:
    """Build a composite ``(kind, device_id)`` key, since a sensor and a gateway may share an id."""
    return F.struct(F.lit(kind).alias("kind"), device_id.alias("device_id"))
