"""Relational database constraints implemented as DataFrame operations.

Checks never raise or drop rows. They record a row's violations in its ``faults`` column, such as
``"quantity: type; rep_id: unknown"``, which is null for a valid row. Value ranges and allowed values
are deliberately not checked: negative quantities and unusual statuses are valid.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    length,
    lit,
    regexp_extract,
    replace,
    rpad,
    rtrim,
    split,
    substring_index,
    when,
)
from pyspark.sql.types import DecimalType, IntegralType, NumericType

from salesmill.functions.clock import timestamp_ntz_literal, truncate_to_second
from salesmill.functions.money import AMOUNT_FORMULAS, stored_amount_columns
from salesmill.operators.grouping import subtotals
from salesmill.operators.ranking import add_row_numbers
from salesmill.operators.sizing import prepare_lookup
from salesmill.operators.skew import is_broadcastable, join_dimension
from salesmill.schema import LOAD_TIME, TEXT, TIMESTAMP_NTZ, Field, TableSpec
from salesmill.sources.scratch import materialize
from salesmill.star import StarSchema

VIOLATIONS_COLUMN = "faults"

# Accepted string formats for each type. The first capture group is the value.
PLAIN_NUMBER_PATTERN = r"\A *([+-]?[0-9]+(\.[0-9]+)?) *\z"
SCIENTIFIC_NUMBER_PATTERN = r"\A *([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]{1,3})?) *\z"
TIMESTAMP_PATTERN = (
    r"\A((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?\z"
)


def apply_defaults(
    df: DataFrame, fields: Iterable[Field], load_time: Column
) -> DataFrame:
    """Add any ``fields`` missing from ``df`` with their default or null. Nulls in existing columns are preserved."""
    missing_fields = [field for field in fields if field.name not in df.columns]
    return df.withColumns(
        {field.name: default_value(field, load_time) for field in missing_fields}
    )


def default_value(field: Field, load_time: Column) -> Column:
    """Return the value to use when ``field`` is omitted."""
    return (load_time if field.default is LOAD_TIME else lit(field.default)).cast(
        field.data_type
    )


def validate_schema(
    df: DataFrame,
    fields: Sequence[Field],
    number_pattern: str = PLAIN_NUMBER_PATTERN,
    overrides: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Cast ``fields`` to their declared types and record the first violation for each.

    Violations are ``null`` for a null required value, ``type`` for an unparseable value, ``range``
    for numeric overflow, and ``length`` for an overlong string. ``overrides`` holds violations
    already detected by the caller, which take precedence.
    """
    to_parse = [
        field
        for field in fields
        if df.schema[field.name].dataType == TEXT != field.data_type
    ]
    # Store intermediate values in their own columns so Spark does not recompute them in every branch.
    parsed = df.withColumns(
        {
            f"{field.name}_text": _extract_value_text(field, number_pattern)
            for field in to_parse
        }
    )
    typed = parsed.withColumns(
        {
            f"{field.name}_typed": _cast_field(field, field in to_parse)
            for field in fields
        }
    )
    violations = {
        field.name: _first_violation(field, field in to_parse) for field in fields
    }
    violations |= {
        name: coalesce(violation, violations[name])
        for name, violation in (overrides or {}).items()
    }
    return (
        add_violations(typed, violations)
        .withColumns({field.name: col(f"{field.name}_typed") for field in fields})
        .drop(*set(typed.columns).difference(df.columns))
    )


def _extract_value_text(field: Field, number_pattern: str) -> Column:
    """Extract the text that represents a value of the field's type, or an empty string if there is no match."""
    number = regexp_extract(field.name, number_pattern, 1)
    if isinstance(field.data_type, DecimalType):
        return number
    if isinstance(field.data_type, IntegralType):
        return when(col(field.name).rlike(r"\A-?[0-9]+\z"), col(field.name)).otherwise(
            _to_integer_text(number)
        )
    if field.data_type == TIMESTAMP_NTZ:
        return regexp_extract(field.name, TIMESTAMP_PATTERN, 1)
    return col(field.name)


def _to_integer_text(number: Column) -> Column:
    """Normalize a ``number`` such as 2.0 or 1e7 to plain digits, or an empty string if it is not an exact integer.

    Uses string operations because the input may exceed the precision of any numeric type.
    """
    mantissa, exponent = (
        regexp_extract(number, r"([^eE]*)[eE]?(.*)", group_index)
        for group_index in (1, 2)
    )
    digits = rtrim(replace(mantissa, lit(".")), lit("0"))
    integer_length = length(substring_index(mantissa, ".", 1)) + coalesce(
        exponent.try_cast("int"), lit(0)
    )
    integer_text = when(
        length(digits) <= integer_length, rpad(digits, integer_length, "0")
    ).otherwise("")
    return when(mantissa.rlike(r"\A[+-]?[0.]+\z"), "0").otherwise(integer_text)


def _cast_field(field: Field, from_text: bool) -> Column:
    value = expr(
        f"try_cast({field.name}{'_text' if from_text else ''} AS {field.data_type.simpleString()})"
    )
    return (
        truncate_to_second(value)
        if field.data_type == TIMESTAMP_NTZ and not from_text
        else value
    )


def _first_violation(field: Field, from_text: bool) -> Column:
    name = field.name
    is_numeric = isinstance(field.data_type, NumericType)
    cases = {f"{name} IS NULL": "'null'" if field.required else "NULL"}
    if from_text:
        cases[f"{name}_text = ''"] = "'type'"
    cases[f"{name}_typed IS NULL"] = "'range'" if is_numeric else "'type'"
    if field.max_length is not None:
        cases[f"char_length({name}) > {field.max_length}"] = "'length'"
    return expr(
        f"CASE {' '.join(f'WHEN {condition} THEN {violation}' for condition, violation in cases.items())} END"
    )


def validate_amounts(sales: DataFrame) -> DataFrame:
    """Add revenue and profit, recording an ``overflow`` violation if either is too large to store."""
    overflows = {
        name: when(expr(f"{name} IS NULL AND ({formula}) IS NOT NULL"), "overflow")
        for name, formula in AMOUNT_FORMULAS.items()
    }
    return add_violations(sales.withColumns(stored_amount_columns()), overflows)


def validate_parent_keys(
    df: DataFrame,
    parents: Iterable[TableSpec],
    star: StarSchema,
    sample_source: DataFrame | None = None,
) -> DataFrame:
    """Record an ``unknown`` violation for each non-null foreign key missing from its parent table.

    Hot keys are sampled from ``sample_source`` if provided, which avoids recomputing ``df``.
    """
    sample_source = df if sample_source is None else sample_source
    for parent in parents:
        key = parent.id_column
        parent_keys = star.table(parent).select(key, lit(True).alias("is_known"))
        joined = join_dimension(df, parent_keys, "left", sample_source)
        violation = when(col(key).isNotNull() & col("is_known").isNull(), "unknown")
        df = add_violations(joined, {key: violation}).drop("is_known")
    return df


def validate_rows(
    df: DataFrame, spec: TableSpec, star: StarSchema, now: datetime
) -> DataFrame:
    """Apply defaults, cast and validate rows for insertion into table ``spec``, using ``now`` as the load time."""
    with_defaults = apply_defaults(df, spec.fields, timestamp_ntz_literal(now))
    return validate_parent_keys(
        validate_schema(with_defaults, spec.fields), spec.parents, star
    )


def add_violations(df: DataFrame, violations: Mapping[str, Column]) -> DataFrame:
    """Append the non-null ``violations``, keyed by column name, to each row's ``faults``."""
    existing = [col(VIOLATIONS_COLUMN)] if VIOLATIONS_COLUMN in df.columns else []
    entries = [
        concat(lit(f"{name}: "), violation) for name, violation in violations.items()
    ]
    annotated = df.withColumn(VIOLATIONS_COLUMN, concat_ws("; ", *existing, *entries))
    return annotated.withColumn(
        VIOLATIONS_COLUMN, when(col(VIOLATIONS_COLUMN) != "", col(VIOLATIONS_COLUMN))
    )


def has_violation(violation: str) -> Column:
    """Return a predicate matching validated rows that have ``violation`` in any column."""
    return col(VIOLATIONS_COLUMN).isNotNull() & col(VIOLATIONS_COLUMN).contains(
        f": {violation}"
    )


def explode_violations(validated: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row per violation with ``key_cols``, ``field_name`` and ``violation``."""
    exploded = validated.select(
        *key_cols, explode(split(VIOLATIONS_COLUMN, "; ")).alias("note")
    )
    parts = split("note", ": ")
    return exploded.select(
        *key_cols, parts[0].alias("field_name"), parts[1].alias("violation")
    )


def split_valid_and_rejected(
    validated: DataFrame, group_col: str, line_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and rejected, rejecting a whole ``group_col`` group if any of its rows is invalid.

    Rejected rows get a ``reason`` identifying their group's first invalid line by ``line_col``. Rows
    are shuffled only if the reasons are too large to broadcast. ``validated`` is read three times, so
    it should be materialized.
    """
    reason = expr(
        f"format_string('line %d: %s', min({line_col}), min_by({VIOLATIONS_COLUMN}, {line_col})) AS reason"
    )
    reasons = materialize(
        validated.dropna(subset=VIOLATIONS_COLUMN).groupBy(group_col).agg(reason)
    )
    reasons = (
        broadcast(reasons) if is_broadcastable(reasons) else prepare_lookup(reasons)
    )
    df = validated.drop(VIOLATIONS_COLUMN)
    return df.join(reasons, group_col, "left_anti"), df.join(reasons, group_col)


def assign_surrogate_keys(
    df: DataFrame, key_col: str, order_by: Sequence[str], max_existing_key: int
) -> DataFrame:
    """Assign consecutive surrogate keys in ``order_by`` order, starting at ``max_existing_key + 1``."""
    return add_row_numbers(df, key_col, order_by, first=max_existing_key + 1)


def find_invalid_keys(
    incoming: DataFrame, key_cols: Sequence[str], stored: DataFrame | None = None
) -> DataFrame:
    """Find null or duplicate keys within and across ``incoming`` and ``stored``."""
    all_keys = incoming.select(*key_cols, lit(0).alias("is_stored"))
    if stored is not None:
        all_keys = all_keys.unionByName(
            stored.select(*key_cols, lit(1).alias("is_stored"))
        )
    counts = subtotals(
        all_keys, key_cols, stored_rows="is_stored", incoming_rows=1 - col("is_stored")
    )
    stored_count = col("stored_rows")
    incoming_count = col("incoming_rows")
    violation = (
        when(reduce(or_, (col(column).isNull() for column in key_cols)), "null_key")
        .when((stored_count > 0) & (incoming_count > 0), "already_stored")
        .when(incoming_count > 1, "repeated_in_batch")
        .when(stored_count > 1, "repeated_in_store")
    )
    return counts.withColumn("problem", violation).dropna(subset="problem")


def find_orphan_keys(
    children: Mapping[TableSpec, DataFrame], star: StarSchema
) -> DataFrame:
    """Find foreign keys in ``children`` that are missing from their parent tables, with a row count for each.

    Each child table is scanned once, and keys are aggregated before the join.
    """
    child_keys = [
        df.unpivot(
            [],
            [parent.id_column for parent in spec.parents],
            "key_column",
            "missing_id",
        ).select(lit(spec.name).alias("child_table"), "key_column", "missing_id")
        for spec, df in children.items()
    ]
    parent_keys = [
        star.table(parent).unpivot([], parent.id_column, "key_column", "missing_id")
        for parent in dict.fromkeys(
            parent for spec in children for parent in spec.parents
        )
    ]
    key_counts = subtotals(
        reduce(DataFrame.union, child_keys).dropna(),
        child_keys[0].columns,
        row_count=lit(1),
    )
    orphans = key_counts.join(
        reduce(DataFrame.union, parent_keys), ["key_column", "missing_id"], "left_anti"
    )
    return orphans.select(key_counts.columns)
