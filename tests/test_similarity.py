import itertools
import random
from collections import Counter

import pytest

from firmlake.operators.similarity import find_similar_pairs, resolve_partner_identities
from tests.by_hand import edit_distance
from tests.support import JAN, row_multiset, make_df, partner_row


def _generate_strings_with_typos(seed):
    rng = random.Random(seed)

    def generate_word(length):
        return "".join(rng.choices("ABC", k=length))

    def add_typo(text):
        position = rng.randrange(len(text))
        return (
            text[:position]
            + generate_word(rng.randrange(2))
            + text[position + rng.randrange(2) :]
        )

    texts = {generate_word(rng.randint(1, 9)) for _ in range(150)} | {
        f"CASA{generate_word(4)}LTDA" for _ in range(60)
    }
    return sorted(
        texts | {add_typo(add_typo(text)) for text in sorted(texts) if len(text) > 2}
    )


@pytest.mark.parametrize(("edits", "crowd"), [(1, 2), (2, 3), (2, 1000), (3, 10)])
def test_similar_pairs_match_brute_force_regardless_of_bucket_splitting(
    spark, edits, crowd
):
    groups = {
        "x": _generate_strings_with_typos(edits),
        "y": _generate_strings_with_typos(edits)[::3],
    }
    all_pairs = (
        (group, a, b, edit_distance(a, b))
        for group, texts in groups.items()
        for a, b in itertools.combinations(texts, 2)
    )
    rows = [(group, text) for group, texts in groups.items() for text in texts]
    similar_pairs = find_similar_pairs(
        make_df(spark, {"part": "string", "text": "string"}, rows),
        edits,
        ["part"],
        crowd,
    )
    assert row_multiset(similar_pairs) == Counter(
        pair for pair in all_pairs if pair[-1] <= edits
    )


def test_identity_resolution_is_transitive_only_within_same_document(spark):
    names = {
        "A": ["Maria", "MARÍA", "MARÍA", "MARIAS", "MARIASS", "JOSÉ", "***", "--"],
        "B": ["Maria"],
    }
    rows = [
        partner_row(JAN, "1", document, name)
        for document, spellings in names.items()
        for name in spellings
    ]
    assert row_multiset(
        resolve_partner_identities(make_df(spark, "partners", rows))
    ) == Counter(
        [("A", name, "MARÍA", 4) for name in ("Maria", "MARÍA", "MARIAS", "MARIASS")]
        + [("A", name, name, 1) for name in ("JOSÉ", "***", "--")]
        + [("B", "Maria", "Maria", 1)]
    )
