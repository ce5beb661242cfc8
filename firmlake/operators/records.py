"""Parse text lines into records, without rejecting malformed lines or triggering a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.datasets import MONEY, SNAPSHOT, Dataset, to_ddl
from firmlake.functions.delimited import field_at, is_blank, parse_record, split_fields
from firmlake.functions.numbers import comma_float, comma_money, strict_integer

_PARSERS = {
    "string": lambda text: F.nullif(text, F.lit("")),
    "int": strict_integer,
    "float": comma_float,
    MONEY: comma_money,
}


def parse_value(text: Column, data_type: str) -> Column:
    """Parse a text field as ``data_type``, returning null if it is empty or invalid."""
    return _PARSERS[data_type](text)


def with_named_fields(
    lines: DataFrame, field_names: Sequence[str], keep_columns: Sequence[str]
) -> DataFrame:
    """Select ``keep_columns`` (which may include ``width``) and the fields of ``line_text``, named by position."""
    fields = F.col("_fields")
    split_lines = lines.withColumn(
        "_fields", split_fields(F.col("line_text"))
    ).withColumn("width", F.size(fields))
    return split_lines.select(
        *keep_columns,
        *(field_at(fields, i).alias(name) for i, name in enumerate(field_names)),
    )


def parse_text_records(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Parse each non-empty line into string columns. Empty fields stay empty strings; missing fields are null."""
    return with_named_fields(
        lines.filter(F.col("line_text") != ""), field_names, [SNAPSHOT]
    )


def parse_typed_records(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse each non-blank line into a silver row. Empty, missing or invalid fields become null."""
    line = F.col("line_text")
    amount_fields = {
        name: data_type
        for name, data_type in dataset.fields.items()
        if data_type in ("float", MONEY)
    }
    record = parse_record(
        line, to_ddl({**dataset.fields, **dict.fromkeys(amount_fields, "string")})
    )
    # Blank lines are dropped by the generator: a filter would be pushed down and decode each line again.
    records = lines.select(SNAPSHOT, F.inline(F.when(~is_blank(line), F.array(record))))
    return records.withColumns(
        {
            name: parse_value(F.col(name), data_type)
            for name, data_type in amount_fields.items()
        }
    )
