"""Finding e-mail addresses, IP addresses, card numbers and phone numbers with built-in expressions only."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmlake.llm.columns import let, match_spans


@dataclass(frozen=True)
class Detector:
    """One ``kind`` of protected entity.

    A match of ``pattern`` that is not ``valid`` is dropped, and no part of it is tried again. Matches with the same
    ``canonical`` form are one entity. Texts without ``sign`` are not searched.
    """

    kind: str
    pattern: str
    valid: Callable[[Column], Column] = F.isnotnull
    canonical: Callable[[Column], Column] = F.lower
    sign: str = ""


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def weighted(digit: Column, from_right: Column) -> Column:
        return (
            F.when(from_right % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    def passes_luhn(digits: Column) -> Column:
        total = F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), weighted),
            F.lit(0),
            lambda a, b: a + b,
        )
        return F.when(F.length(digits).between(12, 19), total % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), passes_luhn)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# The look-behinds and possessive repeats change no match. They keep the search linear and off the call stack,
# however long a run of letters or digits is.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        sign="@",
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    Detector("card", r"[0-9](?:[\x20-]?[0-9]){11,}+", _is_card_number, _extract_digits),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _is_phone_number,
        _extract_digits,
        sign="+",
    ),
)


def _prefilter_text(text: Column, detector: Detector) -> Column:
    return F.when(text.contains(detector.sign), text).otherwise("")


def contains_identifier(
    text: Column, detectors: Sequence[Detector] = DETECTORS
) -> Column:
    """Whether :func:`identifier_spans` finds anything. This is cheaper, and never null."""

    def found(detector: Detector) -> Column:
        matches = F.regexp_extract_all(
            _prefilter_text(text, detector), F.lit(detector.pattern), 0
        )
        return F.exists(matches, lambda value: detector.valid(value))

    return F.coalesce(reduce(operator.or_, map(found, detectors)), F.lit(False))


def identifier_spans(text: Column, detectors: Sequence[Detector] = DETECTORS) -> Column:
    """The ``start``, ``end``, ``kind`` and ``entity`` of every identifier, by start and then the detector's ``rank``.

    Spans of different kinds may overlap. A null text has none.
    """

    def spans(rank: int, detector: Detector) -> Column:
        def described(match: Column) -> Column:
            entity = F.concat(
                F.lit(f"{detector.kind}:"), detector.canonical(match["value"])
            )
            return span(
                match["start"], rank, match["end"], F.lit(detector.kind), entity=entity
            )

        matches = match_spans(_prefilter_text(text, detector), detector.pattern)
        return F.transform(
            F.filter(matches, lambda match: detector.valid(match["value"])), described
        )

    return F.sort_array(F.concat(*(spans(*ranked) for ranked in enumerate(detectors))))


def span(
    start: Column, rank: Column | int, end: Column, kind: Column, **more: Column
) -> Column:
    """A struct that sorts by its start and then by ``rank``."""
    fields = {"start": start, "rank": F.lit(rank), "end": end, "kind": kind, **more}
    return F.struct(*(value.alias(name) for name, value in fields.items()))
