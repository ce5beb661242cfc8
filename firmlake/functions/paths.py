"""Build and parse registry archive paths, and render dated folder templates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmlake.datasets import DATASETS

# Folder template placeholders for the run date and run month.
DATE_PLACEHOLDER = "STARTDATE"
MONTH_PLACEHOLDER = "START_ENDPOINT"

_PREFIXES = {name: dataset.archive_prefix for name, dataset in DATASETS.items()}
_MONTH = r"(?!0000)[0-9]{4}-(?:0[1-9]|1[0-2])"
_ARCHIVE_PATH = rf"\A({_MONTH})/({'|'.join(_PREFIXES.values())})([0-9]+)\.zip\z"


def _map_lookup(key: Column, mapping: dict[str, str]) -> Column:
    return F.coalesce(*(F.when(key == name, value) for name, value in mapping.items()))


def is_known_dataset(name: Column) -> Column:
    return F.coalesce(name.isin(*DATASETS), F.lit(False))


def source_month(run_date: Column) -> Column:
    """Return the registry's ``YYYY-MM`` folder name for a run date."""
    return F.substring(run_date.cast("string"), 1, 7)


def archive_path(dataset: Column, run_date: Column, page: Column) -> Column:
    """Build an archive path such as ``2025-01/Empresas7.zip``. Return null for an unknown dataset."""
    file_name = F.concat(
        _map_lookup(dataset, _PREFIXES), page.cast("string"), F.lit(".zip")
    )
    return F.concat(source_month(run_date), F.lit("/"), file_name)


def is_archive_path(path: Column) -> Column:
    """Return whether a path matches the archive naming pattern of a known dataset."""
    return path.rlike(_ARCHIVE_PATH)


def archive_month(path: Column) -> Column:
    """Return the first day of the month in an archive path."""
    return F.regexp_extract(path, _ARCHIVE_PATH, 1).try_cast("date")


def archive_dataset(path: Column) -> Column:
    dataset_by_prefix = {prefix: name for name, prefix in _PREFIXES.items()}
    return _map_lookup(F.regexp_extract(path, _ARCHIVE_PATH, 2), dataset_by_prefix)


def archive_page(path: Column) -> Column:
    """Extract the page number as a string so that ``Socios7`` and ``Socios07`` remain distinct."""
    return F.regexp_extract(path, _ARCHIVE_PATH, 3)


def render_folder_template(template: Column, run_date: Column) -> Column:
    """Render a folder template for a run date, ensuring a trailing ``/`` unless the template is empty."""
    folder = F.replace(template, F.lit(DATE_PLACEHOLDER), run_date.cast("string"))
    folder = F.replace(folder, F.lit(MONTH_PLACEHOLDER), source_month(run_date))
    return F.concat(
        folder, F.when((template == "") | template.endswith("/"), "").otherwise("/")
    )


def bronze_file_name(dataset: Column, page: Column) -> Column:
    return F.concat(dataset, page.cast("string"), F.lit(".csv"))


def is_safe_relative_path(path: Column) -> Column:
    """Return whether a path is non-null and has no empty, ``.`` or ``..`` segments."""
    return F.coalesce(
        ~F.arrays_overlap(F.split(path, "/"), F.lit(["", ".", ".."])), F.lit(False)
    )
