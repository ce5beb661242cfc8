import re
from itertools import accumulate

from pyspark.sql import functions as F

from firmlake.llm.columns import (
    match_spans,
    replace_spans,
    prefix_scan,
    normalise_text,
    word_count,
)
from firmlake.llm.ordering import with_position
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df


def test_prefix_scan_computes_running_totals_for_short_arrays(spark):
    values = F.filter(F.sequence(F.lit(0), "id"), lambda value: value > 0)
    for length, totals in spark.range(35).select("id", prefix_scan(values)).collect():
        assert totals == list(accumulate(range(1, length + 1)))


def test_word_counts_spans_and_replacements_use_code_points(spark):
    text, pattern = F.col("text"), "[a-m]+"
    spans = match_spans(text, pattern)
    replaced = replace_spans(
        text, F.transform(spans, lambda span: span.withField("replacement", F.lit("#")))
    )
    rows = (
        make_documents_df(spark, [*EDGE_CASE_TEXTS[1:], "a\ufeffb"])
        .select(text, word_count(text), spans, replaced)
        .collect()
    )
    for original, num_words, actual_spans, replaced_text in rows:
        assert num_words == len(original.encode().split())
        assert list(map(tuple, actual_spans)) == [
            (*match.span(), match[0]) for match in re.finditer(pattern, original)
        ]
        assert replaced_text == re.sub(pattern, "#", original)


def test_normalise_text_replaces_invalid_utf8(spark):
    assert (
        spark.range(1)
        .select(normalise_text(F.lit(b"a\xffb").cast("string")))
        .first()[0]
        == "a\ufffdb"
    )


def test_positions_are_exact_across_range_partitions(spark):
    df = spark.range(5000).select((F.col("id") % 2).alias("side"), "id")
    assert (
        with_position(df, ["side"], ["id"]).filter("position = id div 2").count()
        == 5000
    )
