"""Generate a small registry dataset in which nearly every row is an edge case.

All names, documents, malformed lines and corrupt archives are synthetic test data.
"""

import random
import zipfile
from datetime import date, datetime, timedelta, timezone
from math import inf, nan

from tests.support import APR, FEB, JAN, MAR, build_zip

_VALID_CNPJS = [f"{number:08d}" for number in range(1, 41)]
_KEYS = [
    *_VALID_CNPJS,
    None,
    None,
    "",
    "7",
    "00.000.008",
    "00000009 ",
    "123456789",
    "abc",
    "\U0001f3ed",
    "\uffee",
]
_COMPANY_NAMES = [
    *(
        None,
        "",
        " ",
        "-",
        "AÇÃO LTDA",
        "Acao Ltda.",
        "ACAO  LTD",
        "ACAOS LTDA",
        "ACAOS LTDAS",
        "A",
        "B",
        "AB",
    ),
    *(
        " A;B SA ",
        'DIZ "OI"',
        "BARRA\\",
        '\\"',
        "UMA\nDUAS",
        "UMA\r\nDUAS",
        "UMA\rDUAS",
        "FIM\r",
        "A\x85B",
    ),
    *(
        "\xa0",
        "null",
        "#1",
        "\U0001f3ed",
        "\uffee",
        "LONGO " * 300,
        "LONGO " * 299 + "LONGA",
    ),
]
_PARTNER_NAMES = [
    None,
    "",
    "***",
    "-",
    "JOÃO",
    "Joao",
    "JOANA",
    "JOAN",
    "JOANAS",
    "INÊS",
    "INES ",
    "X",
    "Y",
    "ZÉ",
]
_CAPITAL = [
    None,
    0.0,
    -0.0,
    -5.0,
    0.01,
    1.0,
    10.0,
    1000.0,
    1000.0,
    1000.5,
    1e5,
    3e38,
    nan,
    inf,
    -inf,
]
_SIZES = ["03", "03", "03", "01", "05", "3", " 03", "", None]
_EDGE_CASE_ROLES = [
    "23",
    "023",
    "+23",
    " 23 ",
    "\t23\n",
    "-23",
    "23.0",
    "2 3",
    "23\xa0",
    "XX",
    "9" * 11,
    "",
    None,
]
_ROLES = ["49", "22"] * 12 + _EDGE_CASE_ROLES
_DOCUMENTS = [
    None,
    "",
    *(f"***00000{digit}**" for digit in range(6)),
    "0000000100019",
    "00000001/0001-9",
]

_FIELDS = [
    *(
        "",
        "",
        "00000001",
        "00000002",
        "00000003",
        "0000004",
        "cnpj",
        "AÇÃO",
        "A;B",
        'DIZ "OI"',
        '"',
        "BARRA\\",
        " x ",
    ),
    *(
        "A\x85B",
        "\xa0",
        "\x01",
        "#",
        "03",
        "03",
        "23",
        "023",
        "+5",
        "-7",
        " 5",
        "5\x85",
        "2147483647",
        "2147483648",
    ),
]
_AMOUNTS = [
    *(
        "",
        "1000,00",
        "8,5",
        "12,345",
        "-12,345",
        "0,005",
        ",5",
        "5,",
        " 7,25 ",
        "1e3",
        "1,5E-2",
        "+0009,10",
        "12.5",
    ),
    *(
        "123456789,12",
        "9999999999999999,99",
        "9999999999999999,995",
        "123456789012345678",
        "1.234,56",
        "R$ 9,00",
    ),
    *("NaN", "Infinity", "1f", "0x10", "1,2,3", ",", "-", "1e"),
]
_EDGE_CASE_LINES = [
    *(b"", b"   ", b"\t", b"\x0c", b"\x01", b"\x1f"),
    *(b'"', b'""', b";", b'"00000001";"', b"\xef\xbb\xbf1;2", b"\xc0\xaf"),
]


def _random_line(rng):
    if rng.random() < 0.15:
        return rng.choice(_EDGE_CASE_LINES)
    fields = [
        rng.choice(_FIELDS[:7]),
        *rng.choices(_FIELDS, k=3),
        rng.choice(_AMOUNTS + ["23"] * 4),
        "03",
        "",
    ]
    csv_fields = (
        (
            '"' + field.replace('"', '""') + '"'
            if set(field) & set(';"') or rng.random() < 0.6
            else field
        )
        for field in fields[: rng.choice([1, 3, 5, 5, 6, 6, 6, 7])]
    )
    line = ";".join(csv_fields).encode(rng.choice(["latin-1"] * 6 + ["utf-8"]))
    return line[: rng.randrange(len(line) + 1)] if rng.random() < 0.15 else line


def _utc_timestamp(day, **offset):
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc) + timedelta(
        **offset
    )


def _random_line_table(rng, late_snapshot, blank_snapshot):
    rows = [(blank_snapshot, 1, 1, _utc_timestamp(blank_snapshot, hours=6), b"  ")]
    for snapshot in (JAN, FEB, MAR):
        for page in (1, 2, 3):
            delay_hours = [
                0,
                6.5,
                23.999,
                *([24, 700] if snapshot == late_snapshot else []),
            ]
            for line_no in range(1, 40):
                rows.append(
                    (
                        snapshot,
                        page,
                        line_no,
                        _utc_timestamp(snapshot, hours=rng.choice(delay_hours)),
                        _random_line(rng),
                    )
                )
    return rows


def _random_archive(rng):
    names = rng.sample(
        ["a.csv", "b.csv", "in/c.csv", "../d.csv", "/e.csv", "f..g", "ação.csv"],
        rng.randint(1, 3),
    )
    members = {
        name: b"".join(
            _random_line(rng) + rng.choice([b"\n", b"\r\n", b"\r"])
            for _ in range(rng.randint(0, 12))
        )
        + rng.choice([b"", b"00000001;no line end"])
        for name in names
    }
    return build_zip({"in/": b"", **members, "empty.csv": b""})


def make_corrupt_archives():
    valid_zip = build_zip(
        {"a.csv": b"1;SOUND\n", "b.csv": b"2;FLIPPED\n"}, zipfile.ZIP_STORED
    )
    return [
        b"",
        b"<html>Try again later</html>",
        valid_zip[:-30],
        valid_zip.replace(b"FLIPPED", b"FLOPPED"),
    ]


def _random_archive_rows(rng):
    page_paths = [
        f"{month}/{prefix}{page}.zip"
        for month in ("2024-12", "2025-01", "2025-02", "2025-04")
        for prefix in ("Empresas", "Socios")
        for page in (1, 2)
    ]
    edge_case_paths = [
        "2025-01/Socios01.zip",
        f"2025-01/Socios{'9' * 25}.zip",
        "2025-05/Empresas1.zip",
        "2025-13/Socios1.zip",
    ]
    invalid_paths = [
        "2025-01/Socios1.zip.tmp",
        "2025-01/Socios7.zip\n",
        "2025-01/Avisos1.zip",
        "../_a b%20",
        "2025-01",
        "",
    ]
    archives = {
        path: _random_archive(rng)
        for path in page_paths + edge_case_paths + invalid_paths
    }
    archives |= {
        f"2025-02/Socios{page}.zip": content
        for page, content in enumerate(make_corrupt_archives(), start=3)
    }
    archives |= {
        "2025-01/Empresas3.zip": build_zip({}),
        "2025-01/Empresas4.zip": build_zip({"a": b"\xef\xbb\xbf1;MARKED"}),
    }
    return [
        (
            path,
            _utc_timestamp(rng.choice([JAN, FEB]), hours=rng.choice([5, 6, 6.001])),
            content,
        )
        for path, content in archives.items()
    ]


def generate_messy_tables(seed):
    rng = random.Random(seed)
    snapshots = [JAN, FEB, APR, date(2025, 4, 20), date(2025, 7, 1)]

    def random_company_attributes():
        codes = rng.choice([2062, 2062, 2135, 0, None]), rng.choice([49, None])
        return (
            rng.choice(_COMPANY_NAMES),
            *codes,
            rng.choice(_CAPITAL),
            rng.choice(_SIZES),
        )

    def random_partner_attributes():
        if rng.random() < 0.3:
            return (
                rng.choice([1, 1, 1, 1, 2, None]),
                rng.choice(_PARTNER_NAMES),
                rng.choice(_VALID_CNPJS) + "000199",
                "22",
            )
        return (
            rng.choice([1, 2, 2, 3, None]),
            rng.choice(_PARTNER_NAMES),
            rng.choice(_DOCUMENTS),
            rng.choice(_ROLES),
        )

    def generate_snapshot_rows(base_records, attribute_factory):
        return [
            (snapshot, key, *(values if rng.random() < 0.8 else attribute_factory()))
            for snapshot in snapshots
            for key, values in base_records
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 3]))
        ]

    datasets = [*["empresas", "socios"] * 5, "Empresas", "socios ", "", None]
    templates = [
        None,
        "",
        "a/STARTDATE/",
        "START_ENDPOINT/STARTDATE/STARTDATE",
        "startdate",
    ]
    return {
        "companies": [
            *generate_snapshot_rows(
                [(key, random_company_attributes()) for key in rng.sample(_KEYS, 40)],
                random_company_attributes,
            ),
            (MAR, None, *random_company_attributes()),
        ],
        "partners": generate_snapshot_rows(
            [(rng.choice(_KEYS), random_partner_attributes()) for _ in range(190)],
            random_partner_attributes,
        ),
        "company_lines": _random_line_table(rng, late_snapshot=JAN, blank_snapshot=APR),
        "partner_lines": _random_line_table(
            rng, late_snapshot=MAR, blank_snapshot=date(2025, 5, 1)
        ),
        "source_archives": _random_archive_rows(rng),
        "extract_requests": [
            (
                request_no,
                *map(
                    rng.choice,
                    [snapshots, datasets, range(7), ["lake", "", None], templates],
                ),
            )
            for request_no in range(200)
        ],
        "download_faults": [
            (
                request_no,
                attempt,
                rng.choice([None, None, 500, 502, 504, 500, 502, 504, 503, 404, 200]),
            )
            for request_no in range(0, 220, 2)
            for attempt in range(1, 6)
            if rng.random() < 0.8
        ],
    }
