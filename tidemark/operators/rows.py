"""Row-level operators: projection onto a spec, casts, audit columns, updates and deletes.

All are narrow transformations (no shuffle); conditions stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project_columns(df: DataFrame, columns: Sequence[tuple[str, T.DataType]],
                    renames: Mapping[str, str] | None = None) -> DataFrame:
    """Map ``df`` onto a target column list: renamed columns, absent columns as typed nulls.

    Present columns keep their values and types; only absent columns are cast nulls.
    """
    renames = dict(renames or {})
    available = {renames.get(c, c): c for c in df.columns}
    out = []
    for name, dtype in columns:
        if name in available:
            out.append(F.col(f"`{available[name]}`").alias(name))
        else:
            out.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*out)


def assignment_cast(df: DataFrame, types: Mapping[str, T.DataType]) -> DataFrame:
    """Cast the named columns to their target types with ANSI semantics.

    A value the target type cannot represent fails the job instead of becoming null.
    """
    return df.select(*[
        F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])


def audit_defaults(df: DataFrame, now: dt.datetime,
                   columns: Sequence[str] = ("created_at", "updated_at")) -> DataFrame:
    """Fill the audit columns with one insert time, identical for every row of the run."""
    at = F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")
    return df.select(*[c for c in df.columns if c not in columns], *[at.alias(c) for c in columns])


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows whose named columns are all non-null (pushed to the scan as ``IsNotNull``)."""
    cond = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond) if cond is not None else df


def filter_key_eq(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Rows where every named column equals its value; a null never matches."""
    cond = None
    for c, v in values.items():
        eq = F.col(c) == F.lit(v)
        cond = eq if cond is None else cond & eq
    return df.where(cond)


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns on rows where ``cond`` is true; rows where it is false or null are unchanged."""
    hit = F.coalesce(cond, F.lit(False))
    return df.select(*[
        F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
        for c in df.columns])


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; a row whose condition is null stays."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def first_failed_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first rule whose condition is true, null when none is."""
    reason = F.lit(None).cast("string")
    for name, broken in reversed(list(rules)):
        reason = F.when(F.coalesce(broken, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason
