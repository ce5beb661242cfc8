"""Checks on bronze lines. Typing rejects nothing, so these show what it would swallow."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.datasets import SNAPSHOT, Dataset
from firmlake.functions.delimited import is_blank
from firmlake.operators.profile import COMPANY_KEY
from firmlake.operators.records import parse_value, with_named_fields

QUARANTINE_COLUMNS = {
    SNAPSHOT: "date",
    "page": "bigint",
    "line_no": "bigint",
    "short_row": "boolean",
    "bad_key": "boolean",
    "bad_integer": "boolean",
    "bad_capital": "boolean",
    "line_text": "string",
}
_PARTNER_CLASSES = [
    "keyless_rows",
    "orphan_rows",
    "undocumented_rows",
    "repeated_rows",
    "counted_rows",
]
_RECONCILIATION_COLUMNS = [
    "bronze_lines",
    "blank_lines",
    "company_rows",
    "partner_rows",
    "gold_rows",
    *_PARTNER_CLASSES,
]


def find_malformed_lines(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """The non-blank lines that are short, have a malformed key or lose a value when typed."""

    def loses_value(names: list[str]) -> Column:
        lost = (
            (F.col(name) != "")
            & parse_value(F.col(name), dataset.fields[name]).isNull()
            for name in names
        )
        return reduce(or_, lost, F.lit(False)).eqNullSafe(True)

    faults = {
        "short_row": F.col("width") < len(dataset.fields),
        "bad_key": ~F.col("cnpj").rlike(r"\A[0-9]{8}\z"),
        "bad_integer": loses_value(
            [name for name, kind in dataset.fields.items() if kind == "int"]
        ),
        "bad_capital": loses_value(
            [name for name in dataset.fields if name == "capital_social"]
        ),
    }
    place = [SNAPSHOT, "page", "line_no", "line_text"]
    fields = with_named_fields(
        lines.filter(~is_blank(F.col("line_text"))),
        list(dataset.fields),
        [*place, "width"],
    )
    # Coming out of a generator, the flags cannot be inlined into the filter, which would split each line again.
    flags = F.inline(
        F.array(F.struct(*(fault.alias(name) for name, fault in faults.items())))
    )
    return (
        fields.select(*place, flags)
        .filter(reduce(or_, map(F.col, faults)))
        .select(*QUARANTINE_COLUMNS)
    )


def profile_files(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Per file, its usual width and the lines that look like another width, a header or UTF-8."""
    file = [SNAPSHOT, "page"]
    fields = with_named_fields(
        lines, ["first_field"], [*file, "line_text", "raw_line", "width"]
    )
    width, count = F.col("width"), F.col("count")
    has_high_byte = F.octet_length("line_text") > F.octet_length("raw_line")
    widths = fields.groupBy(
        *file, F.when(~is_blank(F.col("line_text")), width).alias("width")
    ).agg(
        F.count("*").alias("count"),
        F.count_if(F.col("first_field") == "cnpj").alias("header_lines"),
        F.count_if(
            has_high_byte & F.is_valid_utf8(F.col("raw_line").cast("string"))
        ).alias("utf8_lines"),
    )
    filled = F.when(width.isNotNull(), count).otherwise(0)
    shapes = widths.groupBy(*file).agg(
        F.sum(count).alias("line_count"),
        F.sum(count - filled).alias("blank_lines"),
        F.min_by(width, F.struct(-filled, width)).alias("usual_width"),
        (F.sum(filled) - F.max(filled)).alias("other_width_lines"),
        F.sum("header_lines").alias("header_lines"),
        F.sum("utf8_lines").alias("utf8_lines"),
    )
    return shapes.select(F.lit(dataset.name).alias("dataset"), "*")


def reconcile_layers(
    lines: DataFrame, companies: DataFrame, partners: DataFrame, gold: DataFrame
) -> DataFrame:
    """Per snapshot, the rows of each layer and what became of every partner row."""
    counts = [
        lines.groupBy(SNAPSHOT).agg(
            F.count("*").alias("bronze_lines"),
            F.count_if(is_blank(F.col("line_text"))).alias("blank_lines"),
        ),
        companies.groupBy(SNAPSHOT).agg(F.count("*").alias("company_rows")),
        partners.groupBy(SNAPSHOT).agg(F.count("*").alias("partner_rows")),
        gold.groupBy(SNAPSHOT).agg(F.count("*").alias("gold_rows")),
        _classify_partner_rows(companies, partners),
    ]
    together = reduce(
        lambda some, more: some.unionByName(more, allowMissingColumns=True), counts
    )
    return together.groupBy(SNAPSHOT).agg(
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in _RECONCILIATION_COLUMNS
        )
    )


def _classify_partner_rows(companies: DataFrame, partners: DataFrame) -> DataFrame:
    per_company = partners.groupBy(*COMPANY_KEY).agg(
        F.count("*").alias("rows"),
        F.count("documento_socio").alias("documented"),
        F.count_distinct("documento_socio").alias("documents"),
    )
    listing = (
        companies.select(*COMPANY_KEY).distinct().withColumn("listed", F.lit(True))
    )
    rows, documented, documents, listed = map(
        F.col, ["rows", "documented", "documents", "listed"]
    )
    return per_company.join(listing, COMPANY_KEY, "left").select(
        SNAPSHOT,
        F.when(F.col("cnpj").isNull(), rows).alias("keyless_rows"),
        F.when(F.col("cnpj").isNotNull() & listed.isNull(), rows).alias("orphan_rows"),
        F.when(listed, rows - documented).alias("undocumented_rows"),
        F.when(listed, documented - documents).alias("repeated_rows"),
        F.when(listed, documents).alias("counted_rows"),
    )


def is_reconciled() -> Column:
    """Whether a row of :func:`layer_accounts` explains every line."""
    return (
        (
            F.col("bronze_lines")
            == F.col("blank_lines") + F.col("company_rows") + F.col("partner_rows")
        )
        & (F.col("gold_rows") == F.col("company_rows"))
        & (F.col("partner_rows") == sum(map(F.col, _PARTNER_CLASSES)))
    )
