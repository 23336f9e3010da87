"""Report queries that apply each operator to its table in a source directory, with one row per input row or piece.

Large outputs, such as token ids and deduplicated texts, are reported as digests. Call the operators
directly to get the full outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    crc32,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sha2,
    when,
)
from pyspark.sql.functions import col

from tillhouse.llm import (
    alignment,
    bpe,
    conversations,
    embeddings,
    html_text,
    jaccard,
    neighbours,
    packing,
    quality,
    substrings,
    toxicity,
    urls,
)
from tillhouse.llm.fingerprints import with_fingerprints
from tillhouse.sources.files import ensure_parallelism

# Manually curated allowlist and blocklist for the crawl.
URL_RULES = (
    urls.UrlRule("allow", "com", "/"),
    urls.UrlRule("block", "example.com", "/en/"),
    urls.UrlRule("allow", "www.example.com", "/en/"),
    urls.UrlRule("block", "net", "/es/"),
    urls.UrlRule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a Parquet table from the source directory, with enough partitions to use all cores."""
    return ensure_parallelism(spark.read.parquet(f"{source}/{name}.parquet"))


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's probability of being prose, learnt by weak supervision, and whether it is kept."""
    documents = read_table(spark, source, "documents")
    scored = quality.score_quality(documents, quality.fit_quality_model(documents))
    return scored.select(
        "doc_id", "score", (col("score") >= quality.MIN_SCORE).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster, based on the Jaccard similarity of five-word shingles."""
    return jaccard.jaccard_join(read_table(spark, source, "documents"))


def near_duplicate_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Return each vector's near-duplicate cluster, based on cosine similarity."""
    return embeddings.find_near_duplicate_vectors(
        read_table(spark, source, "embeddings")
    )


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's Merkle root and tree. The tree can be used to locate edits in a later crawl."""
    return with_fingerprints(read_table(spark, source, "documents")).select(
        "doc_id", "fingerprint", "tree"
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words in repeated passages for each document, and a digest of the remaining words."""
    kept_words = array_join(
        regexp_extract_all("text", lit(substrings.WORD_PATTERN), 0), " "
    )
    digest = sha2(coalesce(kept_words, lit("")), 256)
    deduplicated = substrings.remove_repeated_substrings(
        read_table(spark, source, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def packing_plan(
    spark: SparkSession, source: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences, with a checksum of its ids."""
    documents = read_table(spark, source, "documents")
    pieces = packing.pack_documents(
        documents, tokenizer_path=tokenizer_path, keep_ids=False
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def token_round_trip(
    spark: SparkSession, source: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and of the decoded text."""
    encoded = bpe.encode(
        read_table(spark, source, "documents").select("doc_id", "text"), tokenizer_path
    )
    return bpe.decode(encoded.drop("text"), tokenizer_path).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return html_text.extract_text(read_table(spark, source, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity score. A quarter of the labels are held out of training for evaluation."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    documents = read_table(spark, source, "documents")
    model = toxicity.fit_toxicity_model(
        documents, read_table(spark, source, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    scored = toxicity.score_toxicity(documents, model)
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked using the rules, falling back to its host's path templates.

    A page whose path ends in the id of a labelled document is labelled bad if that document is low quality or toxic.
    """
    is_bad = F.max((col("quality") == 0) | (col("toxic") == 1))
    labels = (
        read_table(spark, source, "labels")
        .groupBy(col("doc_id").cast("string"))
        .agg(is_bad.alias("bad"))
    )
    path_id = regexp_extract(urls.extract_path(col("url")), r"/(\d+)(?:/|\.\w+)?$", 1)
    # Give pages without an id in the path distinct, non-matching join keys to avoid skewing them into one task.
    doc_id = when(path_id != "", path_id).otherwise(concat(lit("page "), "page_id"))
    pages = read_table(spark, source, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    classified = urls.classify_urls(pages.join(labels, "doc_id", "left"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def token_alignment(
    spark: SparkSession,
    source: str,
    bpe_path: str | None = None,
    piece_path: str | None = None,
) -> DataFrame:
    """Align two tokenizers' tokens in each document, and report how frequent its links are across the corpus."""
    texts = read_table(spark, source, "documents").select("doc_id", "text")
    aligned = alignment.align_tokens(texts, bpe_path, piece_path)
    summary_cols = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    digest = (
        when(col("n_groups") > 0, sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    with_support = alignment.with_link_support(
        aligned.select(*summary_cols, digest, "links")
    )
    return with_support.select(*summary_cols, "n_best", "count_sum", "groups_sha256")


def nearest_embeddings(spark: SparkSession, source: str, one_in: int = 20) -> DataFrame:
    """Return the nearest neighbours, by inner product, of each vector whose id is divisible by ``one_in``."""
    vectors = read_table(spark, source, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % one_in == 0)
    )


def get_repaired_conversations(spark: SparkSession, source: str) -> DataFrame:
    """Return each conversation's turns after the minimum-cost repair. ``chunk`` and ``place`` define their order."""
    repairs = conversations.repair_conversations(
        read_table(spark, source, "conversations")
    )
    turns = repairs.select(
        "conv_id", "chunk", posexplode("repaired").alias("place", "repaired")
    )
    return turns.select("conv_id", "chunk", "place", "repaired.*")
