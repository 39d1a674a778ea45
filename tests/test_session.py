"""Tests for deriving a Spark session from the caller's session."""

import pytest
from pyspark.errors import AnalysisException

from fleetpulse.session import derive_session


def test_derived_session_skips_inherited_launch_configs(spark):
    parent_session = spark.newSession()
    # Mimic how SparkSession.Builder applies its options to a session that is already running.
    parent_session._jsparkSession.sessionState().conf().setConfString(
        "spark.driver.memory", "3g"
    )
    parent_session.conf.set("spark.sql.shuffle.partitions", "7")
    parent_session.conf.set("storage.region", "south")

    derived_session = derive_session(
        parent_session, {"spark.sql.caseSensitive": "true"}
    )

    assert derived_session.conf.get("spark.sql.shuffle.partitions") == "7"
    assert derived_session.conf.get("storage.region") == "south"
    assert derived_session.conf.get("spark.sql.caseSensitive") == "true"
    assert parent_session.conf.get("spark.sql.caseSensitive") == "false"


def test_derived_session_rejects_launch_config_override(spark):
    with pytest.raises(AnalysisException, match="CANNOT_MODIFY_CONFIG"):
        derive_session(spark, {"spark.driver.memory": "3g"})
