"""Parse and validate rows against a contract, which compiles to native column expressions."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    StringType,
    StructType,
)

from cupel.contracts.model import Contract, ContractViolation, Field, Unique
from cupel.functions import numbers, text
from cupel.functions.columns import all_of, holds, or_else, quoted
from cupel.functions.dates import parse_date
from cupel.operators.ranking import first_per_key
from cupel.operators.reshape import with_columns_no_pushdown
from cupel.scratch import stage

NORMALISERS: dict[str, Callable[[Column], Column]] = {
    "trim": F.trim,
    "trim_to_null": text.trim_to_null,
    "squeeze_spaces": text.squeeze_spaces,
    "lower": F.lower,
    "upper": F.upper,
    "title": text.title_case,
    "title_alphanumeric": lambda value: text.title_case(value, digits_in_words=True),
    "whole_number": lambda value: numbers.read_whole_number(value).cast("string"),
}

VALUE_RULES: dict[str, Callable[[Column, Any], Column]] = {
    "gt": operator.gt,
    "ge": operator.ge,
    "lt": operator.lt,
    "le": operator.le,
    "min_length": lambda value, limit: F.length(value) >= limit,
    "max_length": lambda value, limit: F.length(value) <= limit,
    "allowed_values": lambda value, allowed: value.isin(list(allowed)),
    "pattern": lambda value, pattern: value.rlike(rf"^(?:{pattern})\z"),
    "email": lambda value, enabled: text.is_email(value) | F.lit(not enabled),
}


class Rule(NamedTuple):
    name: str
    # The label reported in `reasons`: the column name, or the rule name for a row-level rule.
    subject: str
    description: str
    broken: Column


class ValidationSplit(NamedTuple):
    """Accepted and quarantined rows. Every input row appears in exactly one of the two."""

    # Valid rows with parsed values.
    accepted: DataFrame
    # Invalid rows with their raw values, plus the `reasons` and `broken_rules` columns.
    quarantined: DataFrame


def column_types(fields: Sequence[Field]) -> dict[str, DataType]:
    ddl = ", ".join(f"{quoted(field.name)} {field.type}" for field in fields)
    return (
        {field.name: field.dataType for field in StructType.fromDDL(ddl)}
        if fields
        else {}
    )


def build_rules(contract: Contract) -> list[Rule]:
    """Build the column-level rules in column order, followed by the row-level rules."""
    rules = []
    for field in contract.columns:
        name = field.name
        value = F.col(quoted(field.name))
        if not field.nullable:
            rules.append(
                Rule(
                    f"{name}_not_null", name, f"{name} must be present", value.isNull()
                )
            )
        for rule_type, rule_arg in field.rules.items():
            is_violated = holds(~_known(VALUE_RULES, rule_type)(value, rule_arg))
            rules.append(
                Rule(
                    f"{name}_{rule_type}",
                    name,
                    f"{name} must meet {rule_type} {rule_arg}",
                    is_violated,
                )
            )
    for rule in contract.quality_rules:
        is_violated = holds(F.expr(rule.quarantine_if))
        rules.append(Rule(rule.name, rule.name, rule.description, is_violated))
    return rules


def validate_columns(df: DataFrame, contract: Contract) -> None:
    """Raise `ContractViolation` if required columns are missing or disallowed ones are present."""
    missing_cols = [name for name in contract.required if name not in df.columns]
    if missing_cols:
        raise ContractViolation(
            f"{contract.dataset} lacks the columns {', '.join(missing_cols)}"
        )
    extra_cols = [name for name in df.columns if name not in contract.names]
    if extra_cols and not contract.allow_new_columns:
        raise ContractViolation(
            f"{contract.dataset} does not allow {', '.join(extra_cols)}"
        )


def parse_fields(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse each field's column to its declared type, treating missing columns as null."""
    source_types = {field.name: field.dataType for field in df.schema}
    target_types = column_types(fields)

    def parse_field(field: Field) -> Column:
        data_type = target_types[field.name]
        if field.name not in source_types:
            return F.lit(field.default).cast(data_type)
        value = F.col(quoted(field.name))
        if isinstance(source_types[field.name], StringType):
            parsed = _parse_text(value, field, data_type)
            is_missing = or_else(F.trim(value), "") == ""
        else:
            parsed = value.try_cast(data_type)
            is_missing = value.isNull()
            if isinstance(data_type, DoubleType):
                parsed = numbers.finite(parsed)
        if field.default is None:
            return parsed
        return F.when(is_missing, F.lit(field.default).cast(data_type)).otherwise(
            parsed
        )

    return with_columns_no_pushdown(
        df, {field.name: parse_field(field) for field in fields}
    )


def validate_rows(df: DataFrame, contract: Contract) -> DataFrame:
    """Parse and validate rows, listing all failures in a `reasons` column (null if valid)."""
    validate_columns(df, contract)
    return _apply_rules(df, contract)[0].drop("_repeat")


def split(df: DataFrame, contract: Contract) -> ValidationSplit:
    """Validate a batch against the contract and split it into accepted and quarantined rows."""
    validate_columns(df, contract)
    validated_df, rules = _apply_rules(
        df.withColumn("_raw", F.struct(*map(quoted, df.columns))), contract
    )
    return ValidationSplit(
        accepted=validated_df.filter(F.col("reasons").isNull()).drop(
            "_raw", "_repeat", "reasons"
        ),
        quarantined=validated_df.filter(F.col("reasons").isNotNull()).select(
            "_raw.*", "reasons", broken_rules(rules).alias("broken_rules")
        ),
    )


def broken_rules(rules: Sequence[Rule]) -> Column:
    """Return an array of the rule names a row violates, or null if there are none."""
    rule_names = F.concat_ws("\n", *[F.when(rule.broken, rule.name) for rule in rules])
    return F.when(_any_rule_violated(rules), F.split(rule_names, "\n"))


def conform(df: DataFrame, contract: Contract) -> DataFrame:
    """Select or compute the contract's columns. A null in a non-nullable column fails the write."""
    validate_columns(df, contract)

    def conform_field(field: Field) -> Column:
        value = F.col(field.name) if field.name in df.columns else F.lit(field.default)
        if field.formula:
            value = F.expr(field.formula)
        if not field.nullable:
            value = F.coalesce(
                value, F.raise_error(f"{contract.table}.{field.name} is null")
            )
        return value.cast(field.type).alias(field.name)

    return df.select(*map(conform_field, contract.columns))


def _apply_rules(df: DataFrame, contract: Contract) -> tuple[DataFrame, list[Rule]]:
    df = parse_fields(df, contract.columns)
    rules = build_rules(contract)
    if unique := contract.unique:
        df = _flag_duplicates(df, unique, ~_any_rule_violated(rules))
        subject = "_".join(unique.columns)
        description = f"{subject} must be unique"
        rules.append(Rule(f"{subject}_unique", subject, description, F.col("_repeat")))
    return df.withColumn("reasons", _failure_reasons(rules)), rules


def _flag_duplicates(df: DataFrame, unique: Unique, is_valid: Column) -> DataFrame:
    """Flag all but the first valid row per key as `_repeat`. Null keys are never duplicates.

    First rows are selected map-side and joined back by row id to avoid skew from hot keys.
    """
    indexed_df = stage(df.withColumn("_row", F.monotonically_increasing_id()))
    is_candidate = is_valid & all_of(F.col(name).isNotNull() for name in unique.columns)
    order_by = [
        *(F.expr(sort_expr).asc_nulls_last() for sort_expr in unique.prefer),
        "_row",
    ]
    deduplicated_df = first_per_key(
        indexed_df.filter(is_candidate), unique.columns, order_by
    )
    flagged_df = indexed_df.join(
        deduplicated_df.select("_row", F.lit(True).alias("_won")), "_row", "left"
    )
    return flagged_df.withColumn("_repeat", is_candidate & F.col("_won").isNull()).drop(
        "_row", "_won"
    )


def _known(registry: dict[str, Callable], name: str) -> Callable:
    if name not in registry:
        raise ValueError(
            f"a contract names {name!r}, which is none of {', '.join(registry)}"
        )
    return registry[name]


def _parse_text(value: Column, field: Field, data_type: DataType) -> Column:
    for step in field.normalise:
        value = _known(NORMALISERS, step)(value)
    match data_type:
        case IntegralType():
            return numbers.read_integer(value, field.type)
        case DecimalType():
            return numbers.parse_decimal(value, data_type.precision, data_type.scale)
        case DoubleType():
            return numbers.read_double(value)
        case DateType():
            return parse_date(F.trim(value), field.date_layouts)
        case _:
            return value.try_cast(data_type)


def _any_rule_violated(rules: Sequence[Rule]) -> Column:
    return reduce(operator.or_, [rule.broken for rule in rules], F.lit(False))


def _failure_reasons(rules: Sequence[Rule]) -> Column:
    reason_exprs = [
        F.when(
            _any_rule_violated([rule for rule in rules if rule.subject == subject]),
            subject,
        )
        for subject in dict.fromkeys(rule.subject for rule in rules)
    ]
    return F.when(_any_rule_violated(rules), F.concat_ws(",", *reason_exprs))
