"""A relational database for tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from sensor_warehouse.session import local_path, scratch_folder


def embedded_jdbc(spark: SparkSession) -> dict:
    """Connection settings for a new Derby database that lives in this session's own process."""
    folder = local_path(scratch_folder(spark, "derby"))
    spark.sparkContext._jvm.java.lang.System.setProperty("derby.stream.error.file", f"{folder}.log")
    return {"url": f"jdbc:derby:{folder};create=true", "table": "latest",
            "properties": {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}}
