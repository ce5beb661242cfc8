import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from firmlake.llm import queries
from tests.llm.support import (
    make_documents_df,
    piece_vocabulary,
    prose,
    table,
    with_conflicting_columns,
)

QUERIES = [
    queries.quality_scores,
    queries.stored_token_ids,
    queries.personal_data,
    queries.sentence_pieces,
    queries.highest_inner_products,
    queries.rendered_chats,
    queries.source_mix,
    queries.section_token_counts,
    queries.near_duplicates,
    queries.nearest_embeddings,
]


@pytest.fixture(scope="module")
def no_corpus(spark, small_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("no_corpus")
    for name in ("documents", "labels", "embeddings", "conversations"):
        queries.read_corpus_table(spark, small_dir, name).limit(0).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, no_corpus, query):
    assert query(spark, no_corpus).collect() == []


def test_cli_writes_empty_output_for_empty_corpus(spark, no_corpus, tmp_path):
    corpus_pipeline.main([no_corpus, f"{tmp_path}/encoded"])
    encoded_df = spark.read.parquet(f"{tmp_path}/encoded")
    assert (
        encoded_df.columns == ["doc_id", "source", "ids", "n_tokens"]
        and encoded_df.isEmpty()
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The low-quality documents and the email address are synthetic.
    high_quality = [(i, prose(i, 100 + i), ["a", "b", None][i % 3]) for i in range(90)]
    low_quality = [
        (100 + i, "!! ".join(prose(i).upper().split()[: 5 + 3 * i]), "a")
        for i in range(30)
    ]
    pii_doc = 200, f"{prose(200, 300)} ann@example.org", "a"
    duplicates = [
        (201, high_quality[5][1].replace(" ", "  "), "b"),
        high_quality[6],
        (None, high_quality[7][1], None),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark,
            [*high_quality, *low_quality, pii_doc, *duplicates, (130, None), (131, "")],
        )
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(doc_id, int(doc_id < 100)) for doc_id in range(132)]
    table(spark, labels, doc_id=pa.int64(), quality=pa.int32()).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    results, input_dtypes = {}, docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        results[name] = docs_df.collect()

    assert len(results["quality"]) == len(high_quality) + 1 + len(duplicates)
    assert sorted(row[:3] for row in results["near_duplicates"]) == [
        *high_quality,
        pii_doc,
    ]
    masked_doc = 200, pii_doc[1].replace("ann@example.org", "[EMAIL]"), "a"
    assert sorted(row[:3] for row in results["personal_data"]) == [
        *high_quality,
        masked_doc,
    ]
    word_counts = [
        sum(len(row.text.split()) for row in results["mix"] if row.source == name)
        for name in ("a", "b", None)
    ]
    assert [count / sum(word_counts) for count in word_counts] == pytest.approx(
        [5 / 8, 2 / 8, 1 / 8], abs=0.02
    )
    tokenizer = SentencePieceProcessor(model_file=piece_vocabulary())
    decoded = sorted(
        (row.doc_id, tokenizer.decode(row.ids)) for row in results["pieces"]
    )
    assert decoded == sorted((row.doc_id, row.text) for row in results["mix"])
