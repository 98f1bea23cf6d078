"""Exact positions and running totals without a single-task window.

``row_number()`` over a window with no (or a very coarse) partition key sorts
the whole input in one task. Folds (two label groups, one of them possibly
most of the corpus), bootstrap positions and ROC curves need exact ranks over
large inputs, so they use radix buckets instead:

1. **split**: all rows start in one bucket. A bucket with too many rows is split
   by the next part of its values: the first byte in which its strings differ,
   or a cell between its smallest and largest number. This repeats until every
   bucket is small or holds equal values only; then the next order column splits
   on. A bucket is named by the cells it went through, so names sort like rows;
2. **local rank**: ``row_number()`` or running sums within each bucket;
3. **offsets**: rows (or sums) of all buckets before it.

No sample is drawn and nothing is collected. The buckets depend on the data
alone, so a task recomputed after a lost executor yields the same numbers.
"""

from __future__ import annotations

import sys
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polarity.session import cut_lineage

# A bucket with more rows is split again.
ROWS_PER_BUCKET = 1_000_000
#: Cells of a numeric range. Strings are split by byte.
NUMERIC_CELLS = 64


def _sort_col(name: str, descending: bool) -> Column:
    return F.col(name).desc() if descending else F.col(name).asc()


def _same(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[f"_k_{k}"]) for k in keys])


def _half(value: Column) -> Column:
    """About half of a number, so that differences stay finite."""
    return F.greatest(F.lit(-sys.float_info.max), F.least(F.lit(sys.float_info.max), value.cast("double"))) / 2


def _cell(value: Column, text: bool) -> Column:
    """Two characters that sort like the values of a bucket (``_lo`` to ``_hi``); null comes first."""
    if text:
        rest = F.hex(F.substring(value.cast("binary"), F.col("_at"), F.lit(1)))
        found = F.when(rest == "", "-0").otherwise(rest)
    else:
        share = F.coalesce(F.try_divide(_half(value) - _half(F.col("_lo")), _half(F.col("_hi")) - _half(F.col("_lo"))), F.lit(0.0))
        # The ends have cells of their own, so that every split tells some values apart, however close they are.
        inner = F.least(F.floor(share * NUMERIC_CELLS), F.lit(NUMERIC_CELLS - 1)) + 1
        found = F.lpad(F.hex(F.when(value == F.col("_lo"), 0).when(value == F.col("_hi"), NUMERIC_CELLS + 1).otherwise(inner).cast("long")), 2, "0")
    return F.when(value.isNull(), "--").otherwise(found)


def _bucketed(df: DataFrame, order: list[str], groups: list[str], rows: int | None, limit: int) -> DataFrame:
    """``df`` with ``_b``, the name of each row's bucket within its group."""
    df = df.withColumn("_b", F.lit(""))
    if (df.count() if rows is None else rows) <= limit:
        return df
    keys = [*groups, "_b"]
    for name in order:
        text = dict(df.dtypes)[name] == "string"
        value = F.col(name)
        while True:
            sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.count(name).alias("_known"), F.min(name).alias("_lo"), F.max(name).alias("_hi"))
            crowded = sizes.where((F.col("_n") > limit) & ((F.col("_lo") < F.col("_hi")) | F.col("_known").between(F.lit(1), F.col("_n") - 1)))
            if text:
                byte = lambda side, i: F.substring(F.col(side).cast("binary"), i, F.lit(1))
                places = F.sequence(F.lit(1), F.greatest(F.octet_length("_hi"), F.lit(1)))
                crowded = crowded.withColumn("_at", F.coalesce(F.array_min(F.filter(places, lambda i: byte("_lo", i) != byte("_hi", i))), F.lit(1)))
            crowded = cut_lineage(crowded.drop("_n", "_known"))  # at most rows / limit of them
            if crowded.isEmpty():
                break
            crowded = crowded.withColumnsRenamed({k: f"_k_{k}" for k in keys})
            split = F.when(F.col("_k__b").isNotNull(), F.concat("_b", _cell(value, text))).otherwise(F.col("_b"))
            df = df.join(crowded, _same(df, crowded, keys), "left").withColumn("_b", split).select(*df.columns)
    return df


def _with_offsets(df: DataFrame, keys: list[str], descending: bool, sums: dict[str, Column]) -> DataFrame:
    """``df`` with the totals of all buckets before each row's own."""
    before = Window.partitionBy(*keys[:-1]).orderBy(_sort_col("_b", descending)).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*keys).agg(*[total.alias(name) for name, total in sums.items()])
    offsets = totals.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(name) for name in sums])
    return df.join(offsets, _same(df, offsets, keys)).select(*df.columns, *sums)


def with_position(df: DataFrame, order: list[str], group_cols: list[str] = (), descending: bool = False,
                  rows: int | None = None, rows_per_bucket: int | None = None,
                  name: str = "position") -> DataFrame:
    """Add the exact 0-based position of each row in ``order`` within its group.

    ``order`` names the sort columns (strings or numbers; all ascending, or all
    descending); it should be a total order (end it with a unique column),
    otherwise tied rows get distinct positions in an unspecified order. ``rows``
    may pass the row count when the caller knows it.
    """
    keys = [*group_cols, "_b"]
    bucketed = _bucketed(df, list(order), list(group_cols), rows, rows_per_bucket or ROWS_PER_BUCKET)
    joined = _with_offsets(bucketed, keys, descending, {"_offset": F.count(F.lit(1))})
    local = F.row_number().over(Window.partitionBy(*keys).orderBy(*[_sort_col(c, descending) for c in order]))
    return joined.withColumn(name, F.col("_offset") + local - 1).drop("_b", "_offset")


def with_running_totals(df: DataFrame, order: list[str], value_cols: list[str],
                        group_cols: list[str] = (), descending: bool = False, rows: int | None = None,
                        rows_per_bucket: int | None = None, suffix: str = "_cum") -> DataFrame:
    """Add inclusive running sums of ``value_cols`` along ``order`` within each group.

    Rows tied on every ``order`` column are summed in an unspecified order;
    pass a total order when the running value of each row matters.
    """
    keys = [*group_cols, "_b"]
    bucketed = _bucketed(df, list(order), list(group_cols), rows, rows_per_bucket or ROWS_PER_BUCKET)
    out = _with_offsets(bucketed, keys, descending, {f"_o_{c}": F.sum(c) for c in value_cols})
    within = (Window.partitionBy(*keys).orderBy(*[_sort_col(c, descending) for c in order])
              .rowsBetween(Window.unboundedPreceding, 0))
    for c in value_cols:
        out = out.withColumn(f"{c}{suffix}", F.col(f"_o_{c}") + F.sum(c).over(within))
    return out.drop("_b", *[f"_o_{c}" for c in value_cols])
