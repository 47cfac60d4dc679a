"""Spark sessions for tests."""

from pathlib import Path

from pyspark.sql import SparkSession

from duebook.session import build_session

# Tests run thousands of tiny jobs, for which the JVM's optimising JIT compiler costs more than it saves.
SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
)


def create_local_session(temp_dir: Path) -> SparkSession:
    """Create a local session with logging off and a non-UTC time zone, which results must not depend on."""
    spark = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(SHORT_JOB_JVM_OPTIONS),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def create_cluster_like_session(spark: SparkSession) -> SparkSession:
    """Create a session that mimics large inputs by disabling auto-broadcast and AQE partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    return session
