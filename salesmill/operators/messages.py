"""Parse raw JSON sale messages into typed sale fields.

Payloads are parsed as variants to preserve distinctions that schema-based parsing would lose: an
omitted field versus an explicit null, and a string versus a number.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    isnull,
    lit,
    regexp_replace,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from salesmill.operators import validation
from salesmill.operators.validation import VIOLATIONS_COLUMN
from salesmill.schema import SALE_COLUMNS, SALE_FIELDS, SALES, TEXT, Field
from salesmill.star import StarSchema

# The parser rounds numbers with an exponent or many digits, so numbers in such payloads are quoted first.
_DOUBLE_LITERAL_PATTERN = r"[0-9][eE]|[0-9.]{30}"
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-])*+)(-?[0-9][0-9.eE+-]*+)'


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each ``payload`` into the ten sale fields and record schema violations in ``faults``.

    Omitted fields take their default (``received_at`` for the sale date) or are flagged ``missing``
    if they have none. Numbers may be quoted. A payload that is not a JSON object is ``malformed``.
    """
    parsed = _with_parsed_payload(messages).withColumns(
        {field.name: _text_or_default(field) for field in SALE_FIELDS}
    )
    validated = validation.validate_schema(
        parsed,
        SALE_FIELDS,
        validation.SCIENTIFIC_NUMBER_PATTERN,
        _json_type_violations(),
    )
    violations = when(col("body").isNull(), "payload: malformed").otherwise(
        col(VIOLATIONS_COLUMN)
    )
    return validated.select(
        *messages.columns, *SALE_COLUMNS, violations.alias(VIOLATIONS_COLUMN)
    )


def validate_messages(messages: DataFrame, star: StarSchema) -> DataFrame:
    """Parse messages, add revenue and profit, and validate against all fact table constraints."""
    return validation.validate_parent_keys(
        validation.validate_amounts(parse_messages(messages)), SALES.parents, star
    )


def _with_parsed_payload(messages: DataFrame) -> DataFrame:
    """Add the sale fields as variants (``body``) and strings (``texts``); null unless the payload is one JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the payload is
    wrapped in an array followed by its hash, which is the second element only for a single value.
    """
    sentinel = xxhash64("payload")
    wrapped = concat(lit("["), "payload", lit(","), sentinel.cast("string"), lit("]"))
    parsed = messages.withColumn("frame", try_parse_json(wrapped))
    is_single_value = try_variant_get("frame", "$[1]", "bigint") == sentinel
    quoted = try_parse_json(regexp_replace(wrapped, _NEXT_NUMBER_PATTERN, '$1"$2"'))
    lossless = when(col("payload").rlike(_DOUBLE_LITERAL_PATTERN), quoted).otherwise(
        col("frame")
    )

    def to_struct(variant: Column, field_type: str) -> Column:
        fields = ", ".join(f"{name} {field_type}" for name in SALE_COLUMNS)
        return when(
            is_single_value, try_variant_get(variant, "$[0]", f"struct<{fields}>")
        )

    return parsed.withColumns(
        {
            "body": to_struct(col("frame"), "variant"),
            "texts": to_struct(lossless, "string"),
        }
    )


def _text_or_default(field: Field) -> Column:
    text = col(f"texts.{field.name}")
    if field.default is None:
        return text
    default = validation.default_value(field, load_time=col("received_at"))
    return when(isnull(f"body.{field.name}"), default.cast("string")).otherwise(text)


def _json_type_violations() -> dict[str, Column]:
    """Build the per-field checks for violations that are undetectable after casting to string."""
    violations = {}
    for field in SALE_FIELDS:
        field_path = f"body.{field.name}"
        if field.default is None:
            violations[field.name] = when(isnull(field_path), "missing")
        elif field.data_type == TEXT:
            violations[field.name] = when(
                ~schema_of_variant(field_path).isin("STRING", "VOID"), "type"
            )
    return violations
