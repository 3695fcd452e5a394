"""Quality rules given as data, and checked in one pass over each table."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """What every row of ``table`` must keep: a condition in SQL that ``holds``, a column in
    which no two rows are ``unique``-ly named alike, or a column that is ``known``, given with
    the table and the column that list its allowed values. A NULL keeps none of them."""

    table: str
    name: str
    holds: str | None = None
    unique: str | None = None
    known: tuple[str, str, str] | None = None


def check_table(rows: DataFrame, key: str, rules: list[Rule], references: dict[str, DataFrame]) -> DataFrame:
    """Each row's ``row_key`` and the names of the rules that it breaks."""
    kept = []
    for k, rule in enumerate(rules):
        flag = f"_rule_{k}"
        if rule.holds is not None:
            kept.append(F.expr(rule.holds))
        elif rule.unique is not None:
            alone = rows.groupBy(F.col(rule.unique).alias(f"{flag}_of")).agg((F.count("*") == 1).alias(flag))
            rows = rows.join(alone, F.col(rule.unique) == F.col(f"{flag}_of"), "left")
            kept.append(F.col(flag))
        else:
            column, table, of = rule.known
            allowed = references[table].select(F.col(of).alias(f"{flag}_of")).where(F.col(f"{flag}_of").isNotNull()).distinct()
            rows = rows.join(allowed, F.col(column) == F.col(f"{flag}_of"), "left")
            kept.append(F.col(f"{flag}_of").isNotNull())
    broken = F.array_compact(F.array(*[F.when(~F.coalesce(k, F.lit(False)), F.lit(r.name)) for k, r in zip(kept, rules)]))
    return rows.select(F.col(key).cast("string").alias("row_key"), broken.alias("broken"))


def score_rules(checked: dict[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """Per rule, the rows checked, those that fail, and the share that keeps it (NULL without
    rows). ``checked`` has the result of :func:`check_table` for each table."""
    pages = []
    for table, rows in checked.items():
        names = [r.name for r in rules if r.table == table]
        counts = rows.agg(F.count("*").alias("rows_checked"), *[
            F.count_if(F.array_contains("broken", n)).alias(f"_{k}") for k, n in enumerate(names)])
        pages.append(counts.select("rows_checked", F.explode(F.array(*[
            F.struct(F.lit(n).alias("rule"), F.col(f"_{k}").alias("rows_failed")) for k, n in enumerate(names)])).alias("r"))
            .select(F.lit(table).alias("table_name"), "r.rule", "rows_checked", "r.rows_failed"))
    failed, all_rows = F.col("rows_failed").cast("double"), F.col("rows_checked")
    return reduce(DataFrame.unionByName, pages).withColumn("pass_rate", 1 - F.try_divide(failed, all_rows))
