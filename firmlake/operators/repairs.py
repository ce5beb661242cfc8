"""Repair malformed bronze lines where the correction is unambiguous."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.datasets import SNAPSHOT, SOURCE_ENCODING, Dataset
from firmlake.functions.delimited import is_blank
from firmlake.functions.numbers import comma_float
from firmlake.operators.records import parse_value, with_named_fields

LINE_KEY = [SNAPSHOT, "page", "line_no"]


def zero_pad_code(text: Column, width: int) -> Column:
    """Strip dots and spaces from a code of up to ``width`` digits and zero-pad it. Other text is unchanged."""
    digits = F.translate(text, ". ", "")
    return F.when(
        digits.rlike(rf"\A[0-9]{{1,{width}}}\z"), F.lpad(digits, width, "0")
    ).otherwise(text)


def plain_amount(text: Column) -> Column:
    """Strip the currency symbol and thousands separators if that makes an invalid amount parseable."""
    stripped = F.regexp_replace(text, r"R\$|\.(?=[0-9]{3})", "")
    return F.when(
        comma_float(text).isNull() & comma_float(stripped).isNotNull(), stripped
    ).otherwise(text)


_FIELD_REPAIRS = {
    "cnpj": lambda text: zero_pad_code(text, 8),
    "capital_social": plain_amount,
    "cod_porte": lambda text: zero_pad_code(text, 2),
}


def repair_records(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the line key, the repaired and typed fields, and the ``original`` record for each non-blank line.

    ``repairs`` lists the fixes applied: ``encoding`` for a UTF-8 line, the name of each repaired field, or ``header``
    for a header row. Header rows are flagged with ``is_header`` and should not be loaded into any table.
    """
    field_names = list(dataset.fields)
    raw_text = F.col("raw_line").cast("string")
    non_blank = lines.filter(~is_blank(F.col("line_text")))
    flagged = non_blank.withColumn(
        "in_utf8", F.is_valid_utf8(raw_text) & (raw_text != F.col("line_text"))
    )

    def parse_fields(fields: dict[str, Column]) -> list[Column]:
        return [
            parse_value(fields[name], data_type).alias(name)
            for name, data_type in dataset.fields.items()
        ]

    original = {name: F.col(name) for name in field_names}
    decoded = {
        name: F.when(
            F.col("in_utf8"), F.encode(text, SOURCE_ENCODING).cast("string")
        ).otherwise(text)
        for name, text in original.items()
    }
    repaired = {
        name: repair(decoded[name])
        for name, repair in _FIELD_REPAIRS.items()
        if name in field_names
    }
    changes = (F.when(text != decoded[name], name) for name, text in repaired.items())
    is_header = F.col(field_names[0]).eqNullSafe(field_names[0])
    repairs = F.when(is_header, F.lit(["header"])).otherwise(
        F.array(F.when(F.col("in_utf8"), "encoding"), *changes)
    )
    return with_named_fields(flagged, field_names, [*LINE_KEY, "in_utf8"]).select(
        *LINE_KEY,
        *parse_fields(decoded | repaired),
        F.struct(*parse_fields(original)).alias("original"),
        F.array_compact(repairs).alias("repairs"),
        is_header.alias("is_header"),
    )
