"""Column expressions for splitting CSV lines into cells, casting cells to typed values and validating them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from waitmark.schema import (
    Field,
    DecimalKind,
    BooleanKind,
    Kind,
    StringKind,
    IntegerKind,
)

# Cell values that are parsed as null.
MISSING_VALUES = ["", "NA", "N/A", "NaN", "NULL"]

# Spark's casts also accept `1e3`, `.5` and `yes`, so the format is validated before casting.
NUMBER_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"
INTEGER = r"\A *[+-]?[0-9]+ *\z"
BOOLEAN = r"\A(?i:true|false)\z"

# A cell is treated as quoted only if it starts with a quote. Possessive quantifiers prevent
# backtracking and stack overflows on long cells.
QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
CELL_PATTERN = rf'(?:"{QUOTED_CONTENT_PATTERN}")?+(?:[^,\r\n]++|\r(?!\n))*+'
QUOTED_CELL_PATTERN = rf'(?s)\A"({QUOTED_CONTENT_PATTERN})"(.*)'

MISSING_REQUIRED = "missing_required"
NOT_CONVERTIBLE = "not_convertible"
OUT_OF_RANGE = "out_of_range"
TOO_LONG = "too_long"
CHECK_FAILED = "check_failed"
TYPE_RULES = (MISSING_REQUIRED, NOT_CONVERTIBLE, OUT_OF_RANGE, TOO_LONG)


def split_cells(line: Column) -> Column:
    """Split a CSV line into a variable-length array of cells, unquoted but otherwise unchanged."""

    def unquote(cell: Column) -> Column:
        content, suffix = (
            regexp_extract(cell, QUOTED_CELL_PATTERN, group) for group in (1, 2)
        )
        text = concat(replace(content, lit('""'), lit('"')), suffix)
        return when(
            cell.startswith('"') & cell.rlike(QUOTED_CELL_PATTERN), text
        ).otherwise(cell)

    cells = regexp_extract_all(concat(line, lit(",")), lit(f"({CELL_PATTERN}),"))
    return when(line.contains('"'), transform(cells, unquote)).otherwise(
        split(line, ",")
    )


def is_missing(cell: Column) -> Column:
    # `isin` would be unrolled for every cell, making a table's generated code too long for the JVM to compile.
    return cell.isNull() | array_contains(
        split(lit(",".join(MISSING_VALUES)), ","), cell
    )


def default_cell(field: Field) -> Column:
    """Return the field's default as a string (null if it has none), for files that are missing the column."""
    return lit(None if field.default is None else str(field.default)).cast("string")


def convert(cell: Column, kind: Kind) -> Column:
    """Cast a cell to `kind`, returning null if it is missing, malformed or out of range.

    Numbers are rounded half away from zero to the column's scale. Strings are never truncated.
    """
    match kind:
        case StringKind():
            return when(~is_missing(cell), cell)
        case BooleanKind():
            return when(cell.rlike(BOOLEAN), cell.cast("boolean"))
        case DecimalKind():
            return when(cell.rlike(NUMBER_PATTERN), cell.try_cast(kind.stored_type))
        case IntegerKind():
            # Fast path: most cells are short unsigned integers, which need neither rounding nor a range check.
            is_safe_to_cast = cell.rlike(
                rf"\A[0-9]{{1,{len(str(2 ** (kind.bits - 1))) - 1}}}\z"
            )
            rounded = cell.try_cast("decimal(19,0)").try_cast(kind.sql_type)
            return when(is_safe_to_cast, cell.cast(kind.stored_type)).when(
                cell.rlike(NUMBER_PATTERN), rounded
            )


def fails_check(field: Field, value: Column) -> Column:
    """Return whether a value violates the field's check constraint, or null if the value is null."""
    if field.allowed:
        return ~value.isin(*field.allowed)
    return (
        value < field.minimum
        if field.maximum is None
        else ~value.between(field.minimum, field.maximum)
    )


def first_failed_rule(
    field: Field, value: Column, cell: Column | None = None
) -> Column:
    """Return the name of the first validation rule that a value fails, or null if it is valid.

    Pass the raw `cell` that the value was cast from to distinguish a failed cast from a missing value.
    """
    null_rule = MISSING_REQUIRED if field.required else lit(None).cast("string")
    if cell is not None and not isinstance(field.kind, StringKind):
        null_rule = when(is_missing(cell), null_rule)
        if not isinstance(field.kind, BooleanKind):
            null_rule = null_rule.when(cell.rlike(NUMBER_PATTERN), OUT_OF_RANGE)
        null_rule = null_rule.otherwise(NOT_CONVERTIBLE)
    rule = when(value.isNull(), null_rule)
    if isinstance(field.kind, StringKind):
        rule = rule.when(length(value) > field.kind.length, TOO_LONG)
    return rule.when(fails_check(field, value), CHECK_FAILED) if field.check else rule
