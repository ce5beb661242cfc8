import itertools
import re
import sys
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from firmlake.functions import names, numbers, paths
from firmlake.functions.delimited import field_at, is_blank, parse_record, split_fields
from firmlake.functions.rules import DEFAULT_RULES, ProfileRules
from tests import by_hand
from tests.support import JAN, make_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def evaluate(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def apply_to_texts(column_fn, texts):
        df = make_df(session, {"text": "string"}, [(text,) for text in texts])
        return dict(
            df.repartition(2).select("text", column_fn(F.col("text"))).collect()
        )

    return apply_to_texts


def test_parsing_matches_csv_module_for_all_short_well_quoted_lines(evaluate):
    field_pattern = r'(?:"(?:[^"]|"")*"|[^;"]*)'
    line_pattern = re.compile(
        rf'(?:{field_pattern};)*(?:{field_pattern}|"(?:[^"]|"")*)'
    )
    candidates = (
        "".join(chars)
        for length in range(1, 7)
        for chars in itertools.product('a;"\\ ', repeat=length)
    )
    expected = {
        line: by_hand.fields(line)
        for line in candidates
        if line_pattern.fullmatch(line)
    }

    def extract_fields(line):
        return F.array_compact(
            F.array(*(field_at(split_fields(line), position) for position in range(8)))
        )

    assert evaluate(extract_fields, expected) == expected
    records = evaluate(
        lambda line: parse_record(line, "a string, b string, c string"), expected
    )
    assert records == {
        line: tuple(text or None for text in [*fields, "", ""][:3])
        for line, fields in expected.items()
    }


def test_long_field_with_escaped_quotes_is_not_truncated(evaluate):
    line = '1;"' + 'x""' * 200_000 + '";2'
    assert evaluate(lambda text: field_at(split_fields(text), 1), [line]) == {
        line: 'x"' * 200_000
    }


def test_parse_record_ignores_large_number_of_extra_fields(evaluate):
    line = "1;2" + ";" * 100_000
    assert evaluate(lambda text: parse_record(text, "a string, b int"), [line]) == {
        line: ("1", 2)
    }


CASES = {
    "blank": (
        is_blank,
        {
            "": True,
            " \t\x0b\x0c": True,
            "\xa0": False,
            "\x85": False,
            "\x1f": False,
            " ;": False,
        },
    ),
    "integer": (
        numbers.strict_integer,
        {"05": 5, "+5": 5, "-2147483648": -(2**31), "0" * 30 + "1": 1}
        | dict.fromkeys(["", " 5", "5\n", "5.0", "2147483648", "\u0663", "+", None]),
    ),
    "float": (
        numbers.comma_float,
        {
            "123456789,12": 123456792.0,
            " -,5 ": -0.5,
            "1,5e2": 150.0,
            "2.25": 2.25,
            "16777217,0000000001": 16777218.0,
        }
        | dict.fromkeys(["", "1.234,56", "R$ 9,00", "NaN", "inf", "1d", "0x1p3", None]),
    ),
    "money": (
        numbers.comma_money,
        {
            "123456789,12": Decimal("123456789.12"),
            "12,345": Decimal("12.35"),
            "-0,005": Decimal("-0.01"),
            "0,004" + "9" * 60: Decimal("0.00"),
            "0" * 50 + "8,5": Decimal("8.50"),
            "1" + "0" * 50 + "e-48": Decimal("100.00"),
            "9999999999999999,994": Decimal("9999999999999999.99"),
            "0e99": Decimal("0.00"),
            "1e-999999999": Decimal("0.00"),
        }
        | dict.fromkeys(
            ["9999999999999999,995", "1e16", "1e999999999", "1.234,56", "", None]
        ),
    ),
    "foreign": (
        DEFAULT_RULES.is_foreign,
        dict.fromkeys(["23", "023", "+23", " 23 ", "\t23\r\n"], True)
        | dict.fromkeys(
            ["23.0", "230", "-23", "XX", "23\x01", "23\xa0", "2399999999999", "", None],
            False,
        ),
    ),
    "other foreign role": (
        ProfileRules(foreign_role=37).is_foreign,
        {"037": True, "23": False},
    ),
    "folder": (
        lambda template: paths.render_folder_template(template, F.lit(JAN)),
        {
            "": "",
            "a": "a/",
            "START_ENDPOINT/STARTDATE/startdate/": "2025-01/2025-01-01/startdate/",
            None: None,
        },
    ),
    "words": (
        names.plain_words,
        {
            "Ação  & Cia. s/a": ["ACAO", "CIA", "SA"],
            "AC\u0327A\u0303O": ["ACAO"],
            "-": [],
        },
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_column_function_handles_edge_cases(evaluate, case):
    column_fn, expected = CASES[case]
    assert evaluate(column_fn, expected) == expected


def test_plain_form_matches_unicode_decomposition_for_every_character(evaluate):
    characters = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    )
    texts = [
        characters[start : start + 500] for start in range(0, len(characters), 500)
    ]
    expected = {
        text: re.sub("[^A-Za-z0-9]", "", unicodedata.normalize("NFD", text)).upper()
        for text in texts
    }
    assert evaluate(names.plain_form, texts) == expected
