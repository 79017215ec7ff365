"""Column-set operations shared by the readers, cleansers and exporters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by name; names absent from ``df`` are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def apply_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Name columns by position and type them, unreadable values becoming NULL.

    ``schema`` lists the target fields in column order; extra input columns
    are dropped. Casts are ``try_cast``, so ANSI mode never fails a load.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    fields = schema.fields
    named = df.select(*df.columns[: len(fields)]).toDF(*[f.name for f in fields])
    return named.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in fields])


def fill_missing(df: DataFrame, columns: Iterable[str], value: str, null_tokens: Iterable[str] = ()) -> DataFrame:
    """Replace NULL, and any of ``null_tokens``, with ``value`` in the given text columns."""
    tokens = list(null_tokens)
    out = df
    for c in columns:
        col = F.col(c)
        missing = col.isNull() | col.isin(tokens) if tokens else col.isNull()
        out = out.withColumn(c, F.when(missing, F.lit(value)).otherwise(col))
    return out


def blank_missing(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Columns as text for export: NULL, NaN and the text 'NaN' become ''.

    Only ``columns`` are converted (all when None); the others pass through.
    """
    chosen = set(df.columns if columns is None else columns)
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.name not in chosen:
            cols.append(c)
            continue
        if isinstance(field.dataType, NumericType):
            text = F.when(c.isNull() | F.isnan(c.cast("double")), F.lit("")).otherwise(c.cast("string"))
        else:
            text = F.coalesce(F.nullif(c.cast("string"), F.lit("NaN")), F.lit(""))
        cols.append(text.alias(field.name))
    return df.select(*cols)
