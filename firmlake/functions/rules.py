"""Business rules for the company profile."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmlake.functions.numbers import parse_padded_integer


@dataclass(frozen=True)
class ProfileRules:
    """Rules for identifying foreign partners and target companies. The predicates never return null."""

    # Role code assumed to mean foreign, size code of target companies, and exclusive lower bound on partner count.
    foreign_role: int = 23
    target_size: str = "03"
    partner_threshold: int = 1

    def is_foreign(self, role_code: Column) -> Column:
        """Return whether a role code parses to the foreign role: ``023`` and ``+23`` match, ``23.0`` does not."""
        # Prefilter by substring to skip the regex for nearly all rows.
        is_candidate = role_code.contains(str(abs(self.foreign_role)))
        return F.when(
            is_candidate, parse_padded_integer(role_code).eqNullSafe(self.foreign_role)
        ).otherwise(False)

    def has_target_size(self, size_code: Column) -> Column:
        return size_code.eqNullSafe(self.target_size)

    def has_enough_partners(self, partner_count: Column) -> Column:
        return F.coalesce(partner_count, F.lit(0)) > self.partner_threshold

    def is_target(self, size_code: Column, partner_count: Column) -> Column:
        return self.has_target_size(size_code) & self.has_enough_partners(partner_count)


DEFAULT_RULES = ProfileRules()
