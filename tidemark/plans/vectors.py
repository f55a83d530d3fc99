"""Look-ups of similar content by the vectors stored for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.neighbours import nearest_vectors, unusable_reason
from tidemark.session import run_dir
from tidemark.sources.tables import persist, read_table


def set_aside_vectors(df: DataFrame, vector: str, path: str) -> DataFrame:
    """The rows without a usable vector, stored at ``path`` with the ``reason``."""
    return persist(df.withColumn("reason", unusable_reason(vector)).where(F.col("reason").isNotNull()), path)


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most similar vectors of every stored one, ready for look-ups of similar content.

    Vectors that are null, empty, all zeros or hold a null or infinite number have no neighbours;
    they are stored in a table of their own with the reason.
    """
    base = run_dir(spark, "vector_neighbours")
    vectors = read_table(spark, folder, "embeddings")
    set_aside_vectors(vectors, "embedding", f"{base}/set_aside")
    found = nearest_vectors(vectors, "vec_id", "embedding", base)
    return found.select(F.col("id").alias("vec_id"), F.col("neighbour").alias("neighbour_id"), "similarity", "rank")
