"""Spark session configuration. The CLI uses this session, but the jobs can run in any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# A task that writes to only a few partitions can keep a writer open for each and avoid a sort.
CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}
# Spark sizes input splits by bytes on disk, and compressed files hold about 4x as many rows.
SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "32m"}
FAST_GZIP_CONF = {"zlib.compress.level": "BEST_SPEED"}


def session_builder(app_name: str = "loanmart") -> SparkSession.Builder:
    """Return a builder tuned for these jobs; spark-submit sets the master and resources."""
    return (
        SparkSession.builder.appName(app_name)
        # Adaptive query execution sizes output files and splits skewed dates and join keys.
        .config("spark.sql.adaptive.enabled", "true")
        .config(map=CONCURRENT_WRITERS_CONF)
        # Capturing the Python call site of every column operation doubles plan construction time.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single JVM)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply the settings not already set in the session, and unset them on context exit."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
