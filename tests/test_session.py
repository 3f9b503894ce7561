"""Tests for cloning a Spark session with config overrides."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from cohortmill.session import session_with


def test_clones_session_after_builder_changes_driver_memory(spark):
    original_memory = spark.conf.get("spark.driver.memory")
    reused_session = SparkSession.builder.config(
        "spark.driver.memory", "3g"
    ).getOrCreate()
    try:
        cloned_session = session_with(
            reused_session, {"spark.sql.shuffle.partitions": "3"}
        )
        assert cloned_session.conf.get("spark.sql.shuffle.partitions") == "3"
    finally:
        SparkSession.builder.config(
            "spark.driver.memory", original_memory
        ).getOrCreate()


def test_overriding_immutable_config_raises(spark):
    with pytest.raises(AnalysisException, match="CANNOT_MODIFY_CONFIG"):
        session_with(spark, {"spark.driver.memory": "3g"})
