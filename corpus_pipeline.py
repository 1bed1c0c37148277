"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. Its output is written to Parquet and read back as the next stage's input.
All stages process texts without truncation and map empty input to empty output. All but the last preserve extra columns.

Python workers persist across stages and share each executor's memory, so stages use small batches and cache on disk.
"""

from argparse import ArgumentParser

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from tickstrata.llm import (
    language,
    line_dedup,
    mixing,
    ngram_join,
    packing,
    plans,
    tokens,
)
from tickstrata.session import session_builder
from tickstrata.sources.scratch import ScratchDirectory, materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the corpus labels and drop documents whose language is undetermined.

    Texts that are null or contain no letters are dropped. If the corpus has no labels, all rows are dropped. Remaining
    rows pass through unchanged, including duplicates and rows with nulls in other columns.
    """
    _limit_arrow_batch_size(spark)
    return language.filter_by_language(docs, language.fit_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents left with no words.

    Null and empty texts are also dropped. A null doc_id sorts first, rows with the same doc_id and text get the same
    result, and ``n_chars`` is recomputed.
    """
    other_columns = struct("*").dropFields("text").alias("rest")
    deduped_df = line_dedup.drop_repeated_lines(
        docs.select("doc_id", "text", other_columns), cache=StorageLevel.DISK_ONLY
    )
    updated_columns = {"text": col("text"), "n_chars": length("text").cast("long")}
    return deduped_df.filter("lines_kept > 0").select(
        *(updated_columns.get(c, col("rest")[c]).alias(c) for c in docs.columns)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near-duplicates.

    Rows with no words or a null doc_id are never grouped and are kept. Rows with the same doc_id and text are
    deduplicated to one row.
    """
    _limit_arrow_batch_size(spark)
    return ngram_join.drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target source weights. Copies keep the original doc_id.

    A null source sorts last, texts with no words are dropped, and identical rows get the same number of copies.
    """
    return mixing.apply_mix(docs, plans.standard_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token IDs (two bytes each) and its position in a packed sequence.

    Each row is a separate document, even with a null or duplicate doc_id. A null or empty text yields only the
    end-of-document token.
    """
    _limit_arrow_batch_size(spark)
    tokenizer = plans.default_tokenizer()
    chunks_df = tokens.tokenize_documents(
        docs, tokenizer, plans.SEQUENCE_TOKENS, plans.END_OF_DOCUMENT, id_bytes=2
    )
    return packing.pack(chunks_df, plans.SEQUENCE_TOKENS)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "3m")


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Only the final stage's output is kept in storage."""
    docs = plans.read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with ScratchDirectory(spark) as scratch:
        for stage in intermediate_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("corpus", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    spark = session_builder("corpus pipeline").getOrCreate()
    packing.assemble_sequences(run(spark, args.corpus)).write.parquet(args.output)


if __name__ == "__main__":
    main()
