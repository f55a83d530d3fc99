"""One name for each city, however its name was typed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import run_dir
from tidemark.sources.tables import persist, read_extract

#: The extracts with cities, and what their columns for state and city start with.
PLACES = {"customers": "customer", "sellers": "seller", "geolocations": "geolocation"}


def same_name(name: Column) -> Column:
    """Equal for names that differ only in case, accents and the number of spaces."""
    return F.collate(F.regexp_replace(F.trim(name), " +", " "), "UNICODE_CI_AI")


def standard_names(places: DataFrame) -> DataFrame:
    """``state, city, rows, standard_city`` for each spelling in ``places`` of ``state, city``.

    The commonest spelling of a city in its state is the standard, on a tie the smallest.
    Spellings are counted first, so a city with very many rows weighs as much as its spellings.
    """
    spellings = places.where(F.col("city").isNotNull()).groupBy("state", "city").agg(F.count("*").alias("rows"))
    commonest = F.min(F.struct((-F.col("rows")).alias("n"), "city")).over(Window.partitionBy("state", same_name(F.col("city"))))
    return spellings.withColumn("standard_city", commonest["city"])


def standardize(df: DataFrame, prefix: str, names: DataFrame) -> DataFrame:
    """``df`` with the standard spelling in its city column; rows without a city stay as they are."""
    state, city = f"{prefix}_state", f"{prefix}_city"
    known = names.select(F.col("state").alias("_state"), F.col("city").alias("_city"), "standard_city")
    joined = df.join(known, F.col(state).eqNullSafe(F.col("_state")) & (F.col(city) == F.col("_city")), "left")
    return joined.select(*[F.col("standard_city").alias(c) if c == city else F.col(c) for c in df.columns])


def city_name_standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Every spelling of a city in customers, sellers and geolocations with its standard name.

    The three tables are written anew with the standard names.
    """
    base = run_dir(spark, "city_names")
    extracts = {name: read_extract(spark, folder, name) for name in PLACES}
    places = [extracts[name].select(F.col(f"{p}_state").alias("state"), F.col(f"{p}_city").alias("city")) for name, p in PLACES.items()]
    names = persist(standard_names(reduce(DataFrame.unionByName, places)), f"{base}/names")
    for name, prefix in PLACES.items():
        standardize(extracts[name], prefix, names).write.parquet(f"{base}/{name}")
    return names


CITY_NAME_STANDARDIZE_SQL = f"""
WITH p AS ({" UNION ALL ".join(f"SELECT {p}_state AS state, {p}_city AS city FROM {name}" for name, p in PLACES.items())}),
s AS (SELECT state, city, count(*) AS rows, lower(strip_accents(regexp_replace(trim(city, ' '), ' +', ' ', 'g'))) AS name
      FROM p WHERE city IS NOT NULL GROUP BY state, city)
SELECT state, city, rows, first_value(city) OVER (PARTITION BY state, name ORDER BY rows DESC, city) AS standard_city FROM s"""
