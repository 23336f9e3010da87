"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, source)`` and processes the full output of the previous stage. All but the
last preserve the columns of ``documents``, regardless of their names. Only ``doc_id`` and ``text`` are
read, and both are nullable. Texts are never truncated, and empty input produces empty output.

Stages are evaluated lazily, when the caller writes the result. Calling a stage directly therefore leaves the
session's Arrow batch size set to ``BATCH_BYTES``, unless it was already configured. ``run`` restores the setting.

    spark-submit corpus_pipeline.py SOURCE OUTPUT
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length, struct
from pyspark.sql.functions import col

from tillhouse.llm import jaccard, packing, quality, substrings, toxicity
from tillhouse.llm.queries import read_table
from tillhouse.llm.staging import BATCH_BYTES_CONF, arrow_batch_size, workspace
from tillhouse.session import build_session
from tillhouse.sources.files import ensure_parallelism

# The operators process at most this much text at a time, so larger batches only waste memory.
BATCH_BYTES = 2 * 2**20


def _with_small_arrow_batches(
    stage: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Default the Arrow batch size to ``BATCH_BYTES`` before calling the stage.

    With Spark's 64 MB default, per-task copies of a batch can exceed the executor's memory overhead.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
        if spark.conf.get(BATCH_BYTES_CONF, None) is None:
            spark.conf.set(BATCH_BYTES_CONF, str(BATCH_BYTES))
        return stage(spark, docs, source)

    return wrapper


@_with_small_arrow_batches
def without_toxic(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents classified as toxic by a neural network trained on the source's ``labels`` table.

    Null and blank texts are kept, and duplicate rows are kept or dropped together. Nothing is dropped
    unless the labels include both classes.
    """
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity_model(docs, read_table(spark, source, "labels"))
    )


@_with_small_arrow_batches
def without_junk(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop non-prose documents, including null and blank ones. Duplicate rows are kept or dropped together."""
    return quality.drop_low_quality(docs, quality.fit_quality_model(docs))


@_with_small_arrow_batches
def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping the row with the lowest id (nulls last) in each cluster.

    Null and blank texts are never treated as duplicates and are always kept.
    """
    return jaccard.drop_near_duplicates(docs)


@_with_small_arrow_batches
def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Remove long repeated substrings and drop documents that become empty as a result.

    ``n_chars`` is recomputed if present. Null and blank texts are kept, and duplicate rows count as
    repeats of each other.
    """
    deduped_df = substrings.remove_repeated_substrings(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    retained_df = deduped_df.filter(
        (col("n_removed") == 0) | (col("n_removed") < col("n_words"))
    )
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return retained_df.select(updated_row.alias("row")).select("row.*")


@_with_small_arrow_batches
def packed(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Return document segments with their token ids and positions in the packed training sequences.

    Every row is packed, including duplicates. A null or empty text yields only the end-of-text token.
    """
    return packing.pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", without_toxic),
    ("quality", without_junk),
    ("near_duplicates", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage_fn for _, stage_fn in STAGES)
    with arrow_batch_size(spark, BATCH_BYTES), workspace(spark) as materialize:
        for stage_fn in filter_stages:
            docs = ensure_parallelism(materialize(stage_fn(spark, docs, sf_dir)))
        return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.source)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
