"""Value text, business-type labels and date helpers as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Name-suffix rules for the business type of an attribute, first match wins.
# Matching is case-sensitive; '_nfalg' is the spelling of a real source column.
TYPE_SUFFIX_RULES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("_dt", "_from", "_to"), "DATE"),
    (("_amt",), "DECIMAL"),
    (("_nflag", "_nfalg", "_qty"), "INT"),
)
DEFAULT_TYPE = "STRING"

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def data_type_label(name: Column) -> Column:
    """Business type guessed from an attribute name's suffix."""
    expr = None
    for suffixes, label in TYPE_SUFFIX_RULES:
        cond = None
        for s in suffixes:
            c = name.endswith(s)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(DEFAULT_TYPE))


def describe_attribute(name: Column) -> Column:
    return F.concat(F.lit("Attribute "), name)


def value_text(col: Column, dtype: T.DataType) -> Column:
    """A source value as warehouse text.

    Decimals get exactly two fraction digits and never an exponent
    (12345678.90), integers plain digits, dates ``yyyy-MM-dd``, text is kept
    as it is (case and blanks included).  NULL stays NULL.  Floating point
    amounts go through a decimal so they are not printed as ``1.2E7``.
    """
    if isinstance(dtype, (T.DecimalType, T.FloatType, T.DoubleType)):
        return col.cast(T.DecimalType(38, 2)).cast("string")
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    return col.cast("string")


def parse_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text as a date; NULL unless it is a real calendar date
    written in exactly that form (``9999-12-31`` included)."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
