"""Normalise names by converting to uppercase and removing accents and punctuation."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# No character above the Unicode Letterlike Symbols block decomposes into an ASCII letter or digit.
_MAX_ACCENTED_CODE_POINT = 0x214F


@cache
def _build_accent_folding_table() -> tuple[str, str]:
    """Map each character whose NFD decomposition contains an ASCII letter to that letter in uppercase."""
    pairs = [
        (character, part.upper())
        for character in map(chr, range(_MAX_ACCENTED_CODE_POINT + 1))
        for part in unicodedata.normalize("NFD", character)
        if part.isascii() and part.isalpha()
    ]
    return "".join(character for character, _ in pairs), "".join(
        letter for _, letter in pairs
    )


def plain_form(name: Column) -> Column:
    """Normalise a name to the ASCII letters and digits of its NFD decomposition, in uppercase."""
    return F.regexp_replace(
        F.translate(name, *_build_accent_folding_table()), "[^A-Z0-9]+", ""
    )


def plain_words(name: Column) -> Column:
    """Tokenize a name into uppercase words without accents. ``S.A.`` and ``S/A`` both become ``SA``."""
    folded = F.translate(F.upper(name), *_build_accent_folding_table())
    return F.regexp_extract_all(
        F.regexp_replace(folded, r"[^A-Z0-9\s\p{Z}\x85]+", ""), F.lit("[A-Z0-9]+"), 0
    )
