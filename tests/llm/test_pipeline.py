"""End-to-end pipeline tests on a synthetic corpus with cases for every filter."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, octet_length

import corpus_pipeline
from tests.llm.corpus import documents, generate_prose, with_conflicting_columns
from tests.llm.test_toxicity import TOXIC_WORDS, make_labels_df, text
from tillhouse.llm import packing, recurring, texts

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def write_corpus_source(spark, folder, rows, label_rows):
    df = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    with_conflicting_columns(df).withColumn("others", lit(0)).write.parquet(
        f"{folder}/documents.parquet"
    )
    make_labels_df(spark, label_rows).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_output_sequences_contain_exactly_the_clean_text(
    spark, tmp_path, library_tokenizer
):
    rng = random.Random(0)
    clean = {i: text(rng, 120) for i in range(150)} | {
        None: text(rng, 30),
        150: text(rng, 90_000),
    }
    toxic = {200 + i: text(rng, 120, rng.choices(TOXIC_WORDS, k=3)) for i in range(40)}
    low_quality = {
        300 + i: " ### ".join(generate_prose(rng, 100)).upper() for i in range(20)
    }
    duplicate_or_empty = {400: clean[0], 401: f"{clean[1]} Kalo.", 402: None, 403: ""}
    passage = text(rng, 60)
    unique_prefixes = {500: f"{text(rng, 90)} one\n", 501: f"{text(rng, 90)} two\n"}
    overlapping = {
        doc_id: prefix + passage for doc_id, prefix in unique_prefixes.items()
    } | {502: passage}
    rows = [
        *(clean | toxic | low_quality | duplicate_or_empty | overlapping).items(),
        (2, clean[2]),
    ]
    source = write_corpus_source(
        spark,
        tmp_path,
        rows,
        [(n, int(n >= 200)) for n in [*range(100), *range(200, 230)]],
    )

    token_ids_by_doc = {}
    for piece in corpus_pipeline.run(spark, source).orderBy("start").collect():
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    assert {
        doc_id: library_tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == clean | unique_prefixes


@pytest.mark.parametrize(
    "rows", [[], [(None, None), (1, "A short and harmless text.")]]
)
def test_filter_stages_preserve_schema_on_small_input(spark, tmp_path, rows):
    source = write_corpus_source(spark, tmp_path, rows, [])
    docs_df = spark.read.parquet(f"{source}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, source)
        assert result_df.dtypes == docs_df.dtypes
        assert (
            result_df.filter("doc_id = 1").collect()
            == docs_df.filter("doc_id = 1").collect()
        )
    assert corpus_pipeline.packed(spark, docs_df, source).count() == len(rows)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_limits_arrow_batch_size_when_caller_writes_output(
    spark, tmp_path, monkeypatch, name
):
    session = spark.newSession()
    rng = random.Random(0)
    original_blocks = texts.blocks
    documents(spark, list(enumerate(text(rng, 2_000) for _ in range(300)))).coalesce(
        1
    ).write.parquet(f"{tmp_path}/documents.parquet")
    make_labels_df(spark, []).write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = session.read.parquet(f"{tmp_path}/documents.parquet")
    max_bytes = 2.2 * 2**20
    assert docs_df.agg(F.sum(octet_length("text"))).first()[0] > 1.2 * max_bytes

    def blocks_with_size_check(batch, *block_bytes):
        if batch.nbytes > max_bytes:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return original_blocks(batch, *block_bytes)

    for module in (texts, recurring, packing):
        monkeypatch.setattr(module, "blocks", blocks_with_size_check)
    dict(corpus_pipeline.STAGES)[name](session, docs_df, str(tmp_path)).write.parquet(
        f"{tmp_path}/result"
    )
    assert (
        session.read.parquet(f"{tmp_path}/result").select("doc_id").distinct().count()
        == 300
    )


def test_run_does_not_leak_batch_size_config_and_stage_preserves_user_setting(
    spark, tmp_path
):
    session = spark.newSession()
    source = write_corpus_source(
        spark, tmp_path, [(1, "A short and harmless text.")], []
    )
    assert corpus_pipeline.run(session, source).count() == 1
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None

    session.conf.set(BATCH_BYTES_CONFIG_KEY, "1m")
    assert (
        corpus_pipeline.packed(
            session, session.read.parquet(f"{source}/documents.parquet"), source
        ).count()
        == 1
    )
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == "1m"
