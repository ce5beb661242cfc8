"""CSV and JSON Lines exports for downstream systems, written to round-trip losslessly."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firmlake.sources import folders

JSON_OPTIONS = {"ignoreNullFields": False}
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Nulls are normally written as empty fields. With a single column that gives a blank line, which readers skip.
_SINGLE_COLUMN_NULL_VALUE = r"\N"


class Export(NamedTuple):
    """An exported result, stored in its own unique folder under the output location."""

    folder: str
    file_format: str
    schema: StructType

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.schema(self.schema)
        if self.file_format == "json":
            return reader.json(self.folder)
        # With a null sentinel that matches no value, unquoted empty fields are null and "" stays an empty string.
        null_value = (
            _SINGLE_COLUMN_NULL_VALUE if len(self.schema) == 1 else uuid.uuid4().hex
        )
        return reader.options(**_CSV_OPTIONS, multiLine=True, nullValue=null_value).csv(
            self.folder
        )


def export_csv(df: DataFrame, location: str) -> Export:
    """Write a DataFrame as UTF-8 CSV, with a header in every file and quotes escaped by doubling."""
    folder = folders.new_result_folder(location)
    df.write.options(
        **_CSV_OPTIONS,
        nullValue=_SINGLE_COLUMN_NULL_VALUE if len(df.schema) == 1 else "",
    ).csv(folder)
    return Export(folder, "csv", df.schema)


def export_json(df: DataFrame, location: str) -> Export:
    """Write a DataFrame as UTF-8 JSON Lines, keeping null fields and leaving accented characters unescaped."""
    folder = folders.new_result_folder(location)
    df.write.options(**JSON_OPTIONS).json(folder)
    return Export(folder, "json", df.schema)
