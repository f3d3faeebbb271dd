"""A Z-order sort key that clusters rows by several columns at once (Morton, 1966)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    approx_percentile,
    col,
    element_at,
    getbit,
    lit,
    shiftleft,
    when,
)

# Each column is divided into 2**CELL_BITS cells.
CELL_BITS = 8


def with_z_value(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `z_value`, which interleaves the bits of a row's cell indexes in up to seven numeric columns.

    Cells are quantile bins rather than equal-width bins, so a column of 24 codes and one of sparse 64-bit ids have
    equal weight, and a value with a tenth of the rows spans a tenth of the cells. Nulls fall in the first cell.
    """
    fractions = [i / 2**CELL_BITS for i in range(1, 2**CELL_BITS)]
    quantiles = df.agg(*(approx_percentile(key, fractions) for key in keys)).first()
    cell_cols = {
        f"{key}_cell": _cell(col(key), bounds) for key, bounds in zip(keys, quantiles)
    }
    interleaved_bits = (
        shiftleft(getbit(cell_col, lit(bit)).cast("long"), bit * len(keys) + offset)
        for offset, cell_col in enumerate(reversed(cell_cols))
        for bit in range(CELL_BITS)
    )
    return (
        df.withColumns(cell_cols)
        .withColumn("z_value", sum(interleaved_bits))
        .drop(*cell_cols)
    )


def _cell(value: Column, bounds: list | None) -> Column:
    """Return a value's cell index: the number of ascending `bounds` below it, found by binary search."""
    if not bounds:
        return lit(0)
    bounds_array = lit(bounds)
    steps = lit([1 << bit for bit in reversed(range(CELL_BITS))])
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            element_at(bounds_array, acc + step) < value, acc + step
        ).otherwise(acc),
    )
