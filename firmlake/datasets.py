"""Schemas for the two registry datasets and the gold profile derived from them."""

from __future__ import annotations

from dataclasses import dataclass, replace

SNAPSHOT = "snapshot_date"
SOURCE_ENCODING = "ISO-8859-1"


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class Dataset:
    """A registry dataset. ``fields`` defines its silver columns in source file order."""

    name: str
    archive_prefix: str
    fields: dict[str, str]

    @property
    def silver_columns(self) -> dict[str, str]:
        return {SNAPSHOT: "date", **self.fields}


# Column names, order and types of the registry's files.
COMPANIES = Dataset(
    name="empresas",
    archive_prefix="Empresas",
    fields={
        "cnpj": "string",
        "razao_social": "string",
        "natureza_juridica": "int",
        "qualificacao_responsavel": "int",
        "capital_social": "float",
        "cod_porte": "string",
    },
)
PARTNERS = Dataset(
    name="socios",
    archive_prefix="Socios",
    fields={
        "cnpj": "string",
        "tipo_socio": "int",
        "nome_socio": "string",
        "documento_socio": "string",
        "codigo_qualificacao_socio": "string",
    },
)
DATASETS = {dataset.name: dataset for dataset in (COMPANIES, PARTNERS)}

MONEY = "decimal(18,2)"
COMPANIES_DECIMAL = replace(
    COMPANIES, fields={**COMPANIES.fields, "capital_social": MONEY}
)

COMPANY_ATTRIBUTES = [name for name in COMPANIES.fields if name != "cnpj"]

# Columns of the published profile.
PROFILE_COLUMNS = {
    "cnpj": "string",
    "qtde_socios": "bigint",
    "flag_socio_estrangeiro": "boolean",
    "doc_alvo": "boolean",
}
GOLD_COLUMNS = {SNAPSHOT: "date", **PROFILE_COLUMNS}


def get_dataset(name: str) -> Dataset:
    """Look up a dataset by its exact name."""
    if name not in DATASETS:
        raise ValueError(
            f"unknown dataset {name!r}; expected one of {', '.join(DATASETS)}"
        )
    return DATASETS[name]
