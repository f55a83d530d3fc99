"""CSV extracts written and read without loss.

Options chosen so a round trip keeps every value: quotes are doubled (RFC 4180), quoted
fields may span lines, leading and trailing spaces are kept, an empty string is written
quoted (``""``) while null is written as nothing, and zone-less timestamps keep their
microseconds.  Columns bind by position to the declared schema, whatever the header says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# On read, no field equals this text, so only an unquoted empty field becomes null and a
# quoted empty field stays an empty string.
NULL_SENTINEL = "\u0000<null>\u0000"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT + "XXX",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, *, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV files with a header row."""
    df.write.mode(mode).options(**CSV_OPTIONS).option("emptyValue", '""').option(
        "nullValue", "").option("quoteAll", "false").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, *,
             fail_fast: bool = True, multi_line: bool = True) -> DataFrame:
    """Read CSV files by declared schema, binding columns by position.

    ``fail_fast`` makes a value that does not fit its type fail the load.  ``multi_line``
    lets quoted values contain line breaks; it reads each file in one task, so turn it
    off for large extracts known to be single-line.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower())
    reader = reader.option("enforceSchema", "true").option("mode", "FAILFAST" if fail_fast else "PERMISSIVE")
    return reader.option("nullValue", NULL_SENTINEL).option("emptyValue", "").schema(schema).csv(path)
