"""Pure Python reference implementations of jobs that SQL cannot express, written for clarity over speed."""

import csv
import io
import re
import zipfile
import zlib
from collections import Counter, defaultdict
from datetime import date

_PAGE_PATTERN = re.compile(r"([0-9]{4})-(0[1-9]|1[0-2])/(Empresas|Socios)([0-9]+)\.zip")


def read_members(content):
    """Return (name, bytes) for each archive member, or None if the archive is corrupt."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return [
            (entry.filename, archive.read(entry))
            for entry in archive.infolist()
            if not entry.is_dir()
        ]
    except (zipfile.BadZipFile, zlib.error):
        return None


def lines(content):
    return [
        line.decode("latin-1")
        for _, text in read_members(content) or []
        for line in text.splitlines()
    ]


def pages(archives):
    """Yield (path, dataset, month, page, content) for each archive whose path matches the page pattern."""
    for path, _, content in archives:
        if match := _PAGE_PATTERN.fullmatch(path):
            yield path, match[3].lower(), date(int(match[1]), int(match[2]), 1), match[
                4
            ], content


def fields(line):
    return next(csv.reader([line], delimiter=";"))


def parse_records(text_lines, num_columns):
    non_blank_lines = (line for line in text_lines if line.strip(" \t\v\f"))
    return [
        [value or None for value in (fields(line) + [""] * num_columns)[:num_columns]]
        for line in non_blank_lines
    ]


def expected_profiles(companies, partners):
    """Compute the expected gold rows for one snapshot, excluding the date column."""
    documents = defaultdict(set)
    foreign_partner_cnpjs = set()
    for cnpj, _, _, document, role in partners:
        if cnpj is not None:
            documents[cnpj] |= {document} - {None}
            if re.fullmatch(r"\s*\+?0*23\s*", role or "", re.ASCII):
                foreign_partner_cnpjs.add(cnpj)
    return [
        (
            cnpj,
            len(documents[cnpj]),
            cnpj in foreign_partner_cnpjs,
            size == "03" and len(documents[cnpj]) > 1,
        )
        for cnpj, *_, size in companies
    ]


def expected_month_gold(archives, month):
    contents = defaultdict(list)
    for _, dataset, page_month, _, content in pages(archives):
        if page_month == month:
            contents[dataset].append(content)
    if len(contents) < 2 or any(
        read_members(content) is None
        for dataset_contents in contents.values()
        for content in dataset_contents
    ):
        return Counter()
    companies = parse_records(
        (line for content in contents["empresas"] for line in lines(content)), 6
    )
    partners = parse_records(
        (line for content in contents["socios"] for line in lines(content)), 5
    )
    return Counter((month, *row) for row in expected_profiles(companies, partners))


def shortest_path_lengths(edges, start):
    """Return the distance in edges from ``start`` to each reachable node, using breadth-first search."""
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for target in adjacency[node]:
            if target not in distances:
                distances[target] = distances[node] + 1
                queue.append(target)
    return distances


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]
