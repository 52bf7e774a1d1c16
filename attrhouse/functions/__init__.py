"""Column expressions shared by the operators.  All are built-in Spark
expressions, so they run inside whole-stage code generation."""

from attrhouse.functions.values import (
    data_type_label,
    describe_attribute,
    parse_date,
    value_text,
)

__all__ = [
    "data_type_label",
    "describe_attribute",
    "parse_date",
    "value_text",
]
