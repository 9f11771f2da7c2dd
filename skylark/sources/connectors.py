"""Clear errors for data sources whose Spark package is not installed."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.errors import AnalysisException

T = TypeVar("T")

# Maven coordinates of the packages the connector readers and writers need.
PACKAGES = {
    "kafka": "org.apache.spark:spark-sql-kafka-0-10_2.13",
    "org.elasticsearch.spark.sql": "org.elasticsearch:elasticsearch-spark-30_2.13",
}


class ConnectorMissing(RuntimeError):
    """A data source format is not on the classpath."""


def with_connector(fmt: str, action: Callable[[], T]) -> T:
    """Run ``action``; if Spark cannot find the ``fmt`` data source, say which package to add."""
    try:
        return action()
    except AnalysisException as exc:
        text = str(exc)
        if "DATA_SOURCE_NOT_FOUND" in text or "Failed to find data source" in text:
            package = PACKAGES.get(fmt, fmt)
            raise ConnectorMissing(
                f"the '{fmt}' data source is not installed; start Spark with --packages {package}:<spark version>"
            ) from exc
        raise
