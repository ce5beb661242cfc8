"""Sanitisation tests. All names, addresses and numbers are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from firmlake.llm import queries
from firmlake.llm.identifiers import (
    DETECTORS,
    Detector,
    contains_identifier,
    identifier_spans,
)
from firmlake.llm.sanitising import SanitisationPolicy, sanitise
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import row_multiset


def _extract_digits(value):
    return re.sub("[^0-9]", "", value)


def _is_card_number(value):
    digits = _extract_digits(value)[::-1]
    return (
        12 <= len(digits) <= 19
        and sum(sum(divmod(int(d) << i % 2, 10)) for i, d in enumerate(digits)) % 10
        == 0
    )


_REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
}


def _find_identifiers(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def _brute_force_spans(texts, threshold=0.9):
    """Yield the expected redaction spans for each text by checking every entity-term pair for disclosure."""

    def extract_entities(text):
        identifiers = (
            (kind, text[start:end]) for kind, start, end in _find_identifiers(text)
        )
        return {
            (
                kind,
                _extract_digits(value) if kind in ("card", "phone") else value.lower(),
            )
            for kind, value in identifiers
        }

    inverted_index = defaultdict(set)
    for doc_id, text in enumerate(texts):
        terms = {word.lower() for word in re.findall(r"[^\W_]+", text)}
        for key in (
            *terms,
            *(f"{term[:3]}*" for term in terms),
            *extract_entities(text),
        ):
            inverted_index[key].add(doc_id)

    def discloses(term, entity):
        shared_doc_ids = inverted_index[term] & inverted_index[entity]
        pmi = math.log(
            len(shared_doc_ids)
            * len(texts)
            / len(inverted_index[term])
            / len(inverted_index[entity])
        )
        information_content = math.log(len(texts) / len(inverted_index[entity]))
        return (
            len({texts[doc_id] for doc_id in shared_doc_ids}) >= 2
            and pmi > threshold * information_content
        )

    for text in texts:
        pii_spans, entities, term_spans = (
            _find_identifiers(text),
            extract_entities(text),
            [],
        )
        for word in re.finditer(r"[^\W_]+", text):
            term_discloses, prefix_discloses = (
                any(discloses(t, e) for e in entities)
                for t in (word[0].lower(), f"{word[0].lower()[:3]}*")
            )
            if term_discloses and not any(
                start <= word.start() and word.end() <= end
                for _, start, end in pii_spans
            ):
                term_spans.append(
                    ("removed" if prefix_discloses else "generalised", *word.span())
                )
        yield sorted(pii_spans + term_spans, key=lambda span: span[1])


def _to_span_tuples(spans):
    return [(span.kind, span.start, span.end) for span in spans]


def test_identifier_spans_match_reference_patterns(spark):
    identifiers = ["4111 1111 1111 1111", "+1 (555) 010-9999", "x@y.z", "0" * 12]
    rng = random.Random(1)
    fragments = [*"@@..+- (_%a😀10", "b.c", "255", "256", "1.2.", *identifiers]
    texts = [*EDGE_CASE_TEXTS, "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.2.3.4"]
    input_df = make_documents_df(
        spark, texts + ["".join(rng.choices(fragments, k=12)) for _ in range(3000)]
    )
    text_col = F.col("text")
    for original, spans, has_identifier in input_df.select(
        text_col, identifier_spans(text_col), contains_identifier(text_col)
    ).collect():
        assert _to_span_tuples(spans) == _find_identifiers(
            original
        ) and has_identifier == bool(spans), original


def test_generalises_or_removes_quasi_identifiers_and_preserves_other_data(spark):
    clean_texts = [
        f"The nurse of the station wrote about {word}."
        for word in ("starlings", "stamps", "rain") * 20
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *clean_texts]),
        (100, "😀 The nurse Zubaida of Stavelot: ZQ@example.org."),
        (None, "Zubaida wrote from zq@example.org about Stavelot", None),
        (102, "Only once: Quillon at 10.0.0.1, +4 111 111 111 119"),
        (102, "Only once: Quillon at 10.0.0.1, +4 111 111 111 119"),
    ]
    sanitised_rows = [
        (100, "😀 The nurse [REMOVED] of sta*: [EMAIL]."),
        (None, "[REMOVED] wrote from [EMAIL] about sta*", None),
        *[(102, "Only once: Quillon at [IP], [PHONE]")] * 2,
    ]

    def make_corpus_df(records):
        return with_conflicting_columns(
            make_documents_df(spark, records).withColumn(
                "n_chars", F.length("text").cast("long")
            )
        )

    result_df = sanitise(make_corpus_df(rows), length_column="n_chars")
    assert result_df.dtypes == make_corpus_df(rows).dtypes
    assert row_multiset(result_df) == row_multiset(
        make_corpus_df(rows[:-4] + sanitised_rows)
    )
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("threshold", [0.5, 0.9])
def test_spans_match_brute_force_with_high_frequency_entity(spark, threshold):
    rng, texts = random.Random(2), []
    agents = [f"agent{n} Village{n % 3} 10.0.0.{n} a{n}@example.org" for n in range(8)]
    for seed in range(240):
        signature = (
            rng.choice([*agents, *[""] * 16, "agent1 agency"])
            if seed % 3
            else "Helpdesk help@example.org"
        )
        texts += [f"{prose(seed, 15)} {signature}"] * rng.choice([1, 1, 1, 3])
    result = (
        sanitise(
            make_documents_df(spark, texts), SanitisationPolicy(threshold), "spans"
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [_to_span_tuples(row.spans) for row in result] == list(
        _brute_force_spans(texts, threshold)
    )
    assert {"generalised", "removed"} <= {
        span.kind for row in result for span in row.spans
    }


def test_custom_detector_redacts_sensitive_topic(spark):
    policy = SanitisationPolicy(
        detectors=(*DETECTORS, Detector("illness", "(?i)measles")),
        generalise=lambda term: F.lit("<word>"),
    )
    texts = [
        "Measles and a rash",
        "a rash is measles",
        *["a walk and a talk is fine"] * 9,
    ]
    result = Counter(
        row.text for row in sanitise(make_documents_df(spark, texts), policy).collect()
    )
    assert result == Counter(
        ["[ILLNESS] and a <word>", "a <word> is [ILLNESS]", *texts[2:]]
    )


def test_scans_long_character_runs_and_lists_without_truncation(spark):
    contact_list = " ".join(f"name{i} u{i}@example.org" for i in range(5000))
    letters, digits = "a" * 500_000, "1 " * 300_000
    texts = [
        f"{letters} @ x@y.z",
        f"{digits}1.2.3.4",
        "x@y" + ".z" * 200_000,
        contact_list,
        f"Again {contact_list}",
    ]
    result = [
        row.text
        for row in sanitise(make_documents_df(spark, [*texts, "clean"]))
        .orderBy("doc_id")
        .collect()
    ]
    masked = " ".join(["[REMOVED] [EMAIL]"] * 5000)
    assert result == [
        f"{letters} @ [EMAIL]",
        f"{digits}[IP]",
        "[EMAIL]",
        masked,
        f"Again {masked}",
        "clean",
    ]


def test_pii_report_matches_brute_force_on_sample_corpus(spark, medium_dir):
    def format_spans(spans):
        return ",".join(":".join(map(str, span)) for span in spans)

    rows = queries.read_corpus_table(spark, medium_dir, "documents").collect()
    expected = Counter()
    for row, spans in zip(rows, _brute_force_spans([row.text for row in rows])):
        pii_spans = [span for span in spans if span[0] in _REFERENCE_RULES]
        counts = (
            sum(span[0] == kind for span in pii_spans) for kind in _REFERENCE_RULES
        )
        expected[
            row.doc_id,
            *counts,
            sha256(format_spans(pii_spans).encode()).hexdigest(),
            format_spans(spans),
        ] += 1
    assert row_multiset(queries.personal_data(spark, medium_dir)) == expected
