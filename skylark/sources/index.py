"""The staging search index: hits wrapping one tweet document each in ``_source``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylark.sources.connectors import with_connector

SOURCE_FIELDS = ["content", "date", "location", "username"]

HIT_SCHEMA = T.StructType(
    [
        T.StructField("_index", T.StringType()),
        T.StructField("_id", T.StringType()),
        T.StructField("_score", T.DoubleType()),
        T.StructField(
            "_source", T.StructType([T.StructField(n, T.StringType()) for n in SOURCE_FIELDS])
        ),
    ]
)


def read_index_export(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Hits exported as JSON lines, read with the fixed hit schema."""
    return spark.read.schema(HIT_SCHEMA).json(paths)


def read_search_index(
    spark: SparkSession, index: str, options: dict[str, str], connector: str = "org.elasticsearch.spark.sql"
) -> DataFrame:
    """All documents of a live index through its Spark connector (the connector jar must be installed).

    The connector scans shards in parallel; the result is reshaped into the export's hit layout.
    """
    reader = spark.read.format(connector).options(**{"es.read.metadata": "true", **options})
    docs = with_connector(connector, lambda: reader.load(index))
    meta = F.col("_metadata")
    return docs.select(
        meta.getItem("_index").alias("_index"),
        meta.getItem("_id").alias("_id"),
        meta.getItem("_score").cast("double").alias("_score"),
        F.struct(*[F.col(n).cast("string").alias(n) for n in SOURCE_FIELDS]).alias("_source"),
    )


def scan_index(hits: DataFrame) -> DataFrame:
    """One row per hit: ``_id, _score`` and the document fields as stored (nothing parsed)."""
    return hits.select("_id", "_score", *[F.col(f"_source.{n}").alias(n) for n in SOURCE_FIELDS])


def unwrap_hits(hits: DataFrame) -> DataFrame:
    """Replace each hit by its document; a hit without a document gives four NULLs."""
    return hits.select(*[F.col(f"_source.{n}").alias(n) for n in SOURCE_FIELDS])
