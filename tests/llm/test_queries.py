"""Tests for the queries on a generated corpus, validated against DuckDB and held-out labels."""

import hashlib

import numpy as np
import pytest

from tests.duck import assert_same_rows, run_sql
from tests.llm.corpus import collect_multiset
from tillhouse.llm import queries, statements
from tillhouse.llm.__main__ import main


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_documents, queries.repeated_passages]
)
def test_query_matches_reference_sql(spark, sample, query):
    expected = run_sql(getattr(statements, f"{query.__name__.upper()}_SQL"), sample)
    assert_same_rows(query(spark, sample).toArrow(), expected)


@pytest.mark.parametrize(
    ("query", "right", "share"),
    [
        (queries.quality_scores, "kept = (quality = 1)", 0.98),
        (
            queries.toxicity_scores,
            "CASE WHEN held_out THEN predicted = toxic END",
            0.93,
        ),
    ],
)
def test_classifier_meets_accuracy_threshold_on_held_out_labels(
    spark, sample, query, right, share
):
    labelled_df = query(spark, sample).join(
        queries.read_table(spark, sample, "labels"), "doc_id"
    )
    assert labelled_df.selectExpr(f"avg(int({right}))").first()[0] >= share


def test_token_round_trip_digests_match_library_tokenizer(
    spark, sample, library_tokenizer
):
    expected = set()
    for doc_id, text in (
        queries.read_table(spark, sample, "documents")
        .select("doc_id", "text")
        .collect()
    ):
        token_ids = library_tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            np.array(token_ids, "<u4"),
            library_tokenizer.decode(token_ids, skip_special_tokens=False).encode(),
        )
        expected.add(
            (
                doc_id,
                len(token_ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert set(collect_multiset(queries.token_round_trip(spark, sample))) == expected


def test_embedding_and_url_queries_read_source_tables(spark, target):
    # Synthetic site: tag pages are low quality or toxic, and news pages are clean.
    sections = {page_id: "tag" if page_id < 20 else "news" for page_id in range(40)}
    tables = {
        "embeddings": (
            "vec_id long, embedding array<float>",
            [(1, [1.0, 0.0]), (2, [3.0, 0.1]), (3, [0.0, 1.0])],
        ),
        "pages": (
            "page_id long, url string",
            [(n, f"http://a.org/{name}/{n}.html") for n, name in sections.items()],
        ),
        "labels": (
            "doc_id long, quality int, toxic int",
            [(n, int(n >= 10), int(10 <= n < 20)) for n in range(1, 39)],
        ),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{target}/{name}.parquet")
    expected_groups = {(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)}
    assert (
        set(collect_multiset(queries.near_duplicate_embeddings(spark, target)))
        == expected_groups
    )
    expected_verdicts = {
        (page_id, "block" if name == "tag" else "allow")
        for page_id, name in sections.items()
    }
    assert (
        set(collect_multiset(queries.url_verdicts(spark, target), "page_id", "verdict"))
        == expected_verdicts
    )


def test_cli_writes_query_result(spark, sample, target):
    main(["page_texts", "--source", sample, "--output", target])
    assert (
        spark.read.parquet(target).filter("n_chars > 0").count()
        == queries.read_table(spark, sample, "pages").count()
    )
