"""Jobs taking ``(spark, data_dir)`` that run each operator on a directory of corpus tables with production settings.

Jobs that can be expressed in SQL have a matching ``*_SQL`` constant with the equivalent DuckDB query.
"""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, floor, lit, transform, when

from tickstrata.llm import (
    language,
    line_dedup,
    mixing,
    ngram_join,
    packing,
    search,
    tokens,
    url_filter,
    warc,
)
from tickstrata.operators.ordered import WindowAggregate, with_running_aggregates
from tickstrata.session import create_small_dataframe
from tickstrata.sources.scratch import ScratchDirectory, materialize

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0

URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def default_tokenizer() -> str:
    """Return the path to the byte-level BPE vocabulary under TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def rotating_weights(docs: DataFrame, weights: Sequence[int]) -> DataFrame:
    """Return ``source, weight``, assigning weights round-robin to sources sorted by code point, nulls last."""
    sources = materialize(docs.select("source").distinct())
    keyed = sources.selectExpr(
        "source", "int(source IS NULL) AS is_null", "nvl(source, '') AS name"
    )
    numbered = with_running_aggregates(
        keyed, [], ["is_null", "name"], {"number": WindowAggregate(F.sum, lit(1))}
    )
    return numbered.select(
        "source", lit(list(weights))[(col("number") - 1) % len(weights)].alias("weight")
    )


def standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 150% of the word count, with round-robin weights 3, 1, 2 and at most two epochs per document."""
    return mixing.plan_mix(
        docs, rotating_weights(docs, (3, 1, 2)), total_share=1.5, max_epochs=2
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors of every 50th vector by inner product, with components quantized to 1/256 steps."""
    quantized = transform(
        "embedding", lambda x: when(search.is_finite(x), floor(256 * x.cast("double")))
    )
    vectors = read_corpus_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantized
    )
    neighbors = search.top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)
    return neighbors.withColumn("score", col("score").try_cast("long"))


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS steps FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.steps, v.steps)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 50 = 0 AND q.vec_id != v.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = tokens.tokenize_documents(
        docs, default_tokenizer(), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return packing.pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. The 25% of documents marked ``held_out`` are excluded from training."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = language.fit_language_model(docs.filter("NOT held_out"))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, with revisit records for duplicate payloads, then read back and index the records."""
    with ScratchDirectory(spark) as scratch:
        archives = warc.write_archives(
            warc.chunk_pages(read_corpus_table(spark, data_dir, "pages")), scratch.path
        )
        records = warc.build_record_index(warc.read_archives(archives))
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "is_intact",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using URL_RULES, falling back to host reputation."""
    rules = create_small_dataframe(
        spark, URL_RULES, "action string, host string, path string"
    )
    return url_filter.classify_urls(read_corpus_table(spark, data_dir, "pages"), rules)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    plan = standard_mix(read_corpus_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.9 on three-word shingles."""
    clusters = ngram_join.similarity_classes(
        read_corpus_table(spark, data_dir, "documents"), 3, 0.9
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text, dropping lines with a word similarity of at least 0.8 to an earlier line."""
    return line_dedup.drop_repeated_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
