"""Column expressions shared by the change-data operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operation codes of a change row, as the source database's change capture emits them.
OP_DELETE, OP_INSERT, OP_UPDATE_BEFORE, OP_UPDATE_AFTER = 1, 2, 3, 4

# End of an open validity interval.
OPEN_END = dt.datetime(9999, 12, 31, 0, 0)


def open_end() -> Column:
    """9999-12-31 00:00 as ``timestamp_ntz``."""
    return F.lit(OPEN_END.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def operation_label(op: Column | str) -> Column:
    """Operation code to label; anything else, NULL included, is UNKNOWN."""
    op = F.col(op) if isinstance(op, str) else op
    return (F.when(op == OP_DELETE, "DELETE")
            .when(op == OP_INSERT, "INSERT")
            .when(op == OP_UPDATE_BEFORE, "UPDATE_BEFORE")
            .when(op == OP_UPDATE_AFTER, "UPDATE_AFTER")
            .otherwise("UNKNOWN"))


def landing_date(ts: Column | str = "ingest_ts") -> Column:
    """The landing day of a change row: the date of its ingest time."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(ts)


def batch_id(day: Column | str) -> Column:
    """Batch id of a landing day: the date as the integer yyyymmdd."""
    day = F.col(day) if isinstance(day, str) else day
    return F.date_format(day, "yyyyMMdd").cast("int")


def batch_time(day: Column | str) -> Column:
    """Process time of a landing day's batch: that date at 02:00."""
    day = F.col(day) if isinstance(day, str) else day
    return F.to_timestamp_ntz(F.date_format(day, "yyyy-MM-dd 02:00:00"))


def change_order(prefix: str = "") -> Column:
    """Order of changes: log position, then sequence inside it, then operation."""
    return F.struct(F.col(prefix + "cdc_lsn").alias("lsn"),
                    F.col(prefix + "cdc_seq").alias("seq"),
                    F.col(prefix + "cdc_op").alias("op"))


def lsn_literal(hex_text: str | None) -> Column:
    """A log position given as hex text, as a binary literal (NULL stays NULL)."""
    if hex_text is None:
        return F.lit(None).cast("binary")
    return F.unhex(F.lit(hex_text))


def lsn_above(lsn: Column, mark: Column) -> Column:
    """True when ``lsn`` is above ``mark``; a NULL mark means no lower limit."""
    return mark.isNull() | (lsn > mark)


def row_hash(columns: list[str] | tuple[str, ...]) -> Column:
    """Lower-case hex SHA-256 of the non-NULL values joined by '|'.

    ``decimal(19,4)`` values cast to text keep their four decimals (12.5 is
    ``12.5000``) and integers are plain digits. NULLs are skipped, so
    different rows can share a hash.
    """
    return F.sha2(F.concat_ws("|", *[F.col(c).cast("string") for c in columns]), 256)
