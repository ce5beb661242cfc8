"""Storage locations and ingestion settings for a data lake."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

from firmlake.datasets import COMPANIES, COMPANIES_DECIMAL, PARTNERS, Dataset
from firmlake.functions.rules import DEFAULT_RULES, ProfileRules
from firmlake.sources.download import DEFAULT_POLICY, DownloadPolicy, is_http_url


@dataclass(frozen=True)
class LakeConfig:
    """Data lake configuration. Locations must be URIs accessible from every executor.

    ``source`` is the registry URL, a mirror directory or a ``.parquet`` table of archives.
    An HTTP source cannot be listed, so ``pages`` must specify every page. The other two source
    types always provide all their pages.
    """

    bronze: str
    silver: str
    gold: str
    results: str
    source: str = ""
    database: str = "registry"
    pages: Sequence[int] = ()
    exact_capital: bool = False
    rules: ProfileRules = DEFAULT_RULES
    download: DownloadPolicy = DEFAULT_POLICY

    def __post_init__(self) -> None:
        if is_http_url(self.source) and not self.pages:
            raise ValueError(
                "a web source cannot be listed, so pages must name every page of a month"
            )

    @classmethod
    def under(cls, root: str, **settings) -> LakeConfig:
        """Create a config with each layer in a subdirectory of ``root``, unless overridden in ``settings``."""
        layer_paths = {
            layer: f"{root.rstrip('/')}/{layer}"
            for layer in ("bronze", "silver", "gold", "results")
        }
        return cls(**{**layer_paths, **settings})

    @classmethod
    def from_json(cls, path: str) -> LakeConfig:
        """Load a config from a JSON object with this class's fields. ``root`` may replace the four locations."""
        settings = json.loads(Path(path).read_text(encoding="utf-8"))
        settings["rules"] = ProfileRules(**settings.get("rules", {}))
        settings["download"] = DownloadPolicy(**settings.get("download", {}))
        return cls.under(**settings) if "root" in settings else cls(**settings)

    @property
    def datasets(self) -> tuple[Dataset, Dataset]:
        return COMPANIES_DECIMAL if self.exact_capital else COMPANIES, PARTNERS

    def bronze_of(self, dataset: Dataset) -> str:
        return f"{self.bronze.rstrip('/')}/{dataset.name}"

    def silver_of(self, dataset: Dataset) -> str:
        return f"{self.silver.rstrip('/')}/{dataset.name}"
