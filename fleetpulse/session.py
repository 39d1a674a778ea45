"""Spark session configuration and helpers for the jobs."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_CONFIG = {
    # A single facility or sensor can account for a third of a join's rows. Splitting that skewed
    # partition is worth an extra shuffle downstream.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming queries keep one state row per device, which does not fit on the heap for a large fleet.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every expression slows down the construction of wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs ship no custom classes, and a class loader per stream would recompile all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # A micro-batch uses more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # By default an Arrow batch of strings sent to Python takes tens of megabytes, with several off-heap copies.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**22),
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. If ``master`` is omitted, it is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("fleetpulse").config(
        map={**SESSION_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def derive_session(spark: SparkSession, config: Mapping[str, str]) -> SparkSession:
    """Create a session with the settings of ``spark`` overridden by ``config``, leaving ``spark`` unchanged."""
    new_session = spark.newSession()
    inherited_config = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **config}.items():
        if inherited_config.get(key) != value:
            try:
                new_session.conf.set(key, value)
            except AnalysisException as error:
                # getOrCreate() copies even launch-time settings into a running session; these cannot be set here.
                if key in config or error.getCondition() != "CANNOT_MODIFY_CONFIG":
                    raise
    return new_session


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently in a thread pool, inheriting the caller's job group."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
