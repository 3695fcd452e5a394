"""Conversion of rows that arrive as text to a table's declared types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def convert(rows: DataFrame, schema: T.StructType, defaults: dict[str, object] | None = None,
            widths: dict[str, int] | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows in the types of ``schema``, and the rows that do not convert.

    Columns that already have their declared type stay as they are. A NULL takes the
    column's value in ``defaults``, if there is one; where a column of ``schema`` is not
    nullable, it is refused. Texts are cut to their ``widths`` in characters.

    A row with a refused value is set aside whole: the second result has all its original
    columns, and names the first such column (``column_name``), its text (``bad_text``) and
    why (``reason``: 'not a <type>' or 'missing').
    """
    defaults, widths = defaults or {}, widths or {}
    values, refused = {}, []
    for field in schema.fields:
        name, kind, given = field.name, field.dataType.simpleString(), F.col(field.name)
        value: Column = given
        if rows.schema[name].dataType != field.dataType:
            value = given.try_cast(field.dataType)
            refused.append((name, given.isNotNull() & value.isNull(), f"not a {kind}"))
        if name in widths:
            value = F.substring(value, 1, widths[name])
        if name in defaults:
            value = F.coalesce(value, F.lit(defaults[name]).cast(field.dataType))
        elif not field.nullable:
            refused.append((name, given.isNull(), "missing"))
        values[name] = value
    why = F.coalesce(*[F.when(bad, F.struct(F.lit(name).alias("column_name"), F.col(name).cast("string").alias("bad_text"),
                                            F.lit(reason).alias("reason"))) for name, bad, reason in refused],
                     F.lit(None).cast("struct<column_name: string, bad_text: string, reason: string>"))
    judged = rows.withColumn("_refused", why)
    good = judged.where(F.col("_refused").isNull()).select(*[v.alias(n) for n, v in values.items()])
    return good, judged.where(F.col("_refused").isNotNull()).select(*rows.columns, "_refused.*")
