"""Jobs that run the operators on a corpus folder with production settings.

The folder holds Parquet tables such as ``documents``, ``labels``, ``benchmark`` and ``embeddings``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length

from meterhouse.llm.decontamination import find_contamination
from meterhouse.llm.embedding_dedup import find_near_duplicate_vectors
from meterhouse.llm.html_extraction import ContentModel
from meterhouse.llm.licenses import scan_licenses
from meterhouse.llm.packing import pack_pieces, assemble_sequences
from meterhouse.llm.preference_format import format_preferences
from meterhouse.llm.quality import QualityModel
from meterhouse.llm.resharding import ShardedCorpus
from meterhouse.llm.text_dedup import SimilarityConfig, find_near_duplicate_groups
from meterhouse.llm.tokenizing import tokenize_into_pieces
from meterhouse.llm.toxicity import ToxicityModel
from meterhouse.llm.training import held_out
from meterhouse.scratch import resolve_output_folder
from meterhouse.sources import files

GOOD_FROM, TOXIC_FROM = 0.7, 0.3
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
# Notice phrases whose positions are included in the license report.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(files.join(folder, f"{name}.parquet"))


def read_training_tables(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return all documents and the training labels, which exclude the held-out fold."""
    labels_df = read_table(spark, folder, "labels")
    return read_table(spark, folder, "documents"), labels_df.filter(~held_out())


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of all ``pages`` with a model trained on ``labelled_pages``."""
    model = ContentModel.fit(read_table(spark, folder, "labelled_pages"))
    return extract_page_texts(read_table(spark, folder, "pages"), model)


def extract_page_texts(pages_df: DataFrame, model: ContentModel) -> DataFrame:
    """Return each page's ID, URL, main ``text`` and text length (``n_chars``)."""
    texts_df = pages_df.select("page_id", "url", model.main_text("html").alias("text"))
    return texts_df.withColumn("n_chars", length("text").cast("bigint"))


def reshard_documents(
    spark: SparkSession, folder: str, output: str | None = None, shards: int = 40
) -> DataFrame:
    """Rewrite the documents into shards balanced by byte size and return each row's location."""
    source_corpus = ShardedCorpus.from_files(
        spark, files.join(folder, "documents.parquet")
    )
    return (
        source_corpus.reshard(shards, resolve_output_folder(spark, output))
        .read()
        .selectExpr(
            "row.doc_id",
            "size",
            "crc32(binary(ifnull(row.text, ''))) AS text_crc32",
            "'bytes' AS law",
            "shard",
            "slot",
            "int(NULL) AS grown_shard",
        )
    )


def group_similar_embeddings(
    spark: SparkSession, folder: str, cosine: float = 0.98
) -> DataFrame:
    """Group near-duplicate embeddings within each label and mark each group's lowest ID as kept."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"), cosine)


def build_packing_plan(
    docs_df: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document piece's sequence and offset, with a checksum instead of token IDs."""
    pieces_df = _pieces(docs_df, tokenizer_folder)
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def pack_documents(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Plan the packing of all documents into 4096-token sequences using best-two-fit.

    ``tokenizer_folder`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    return build_packing_plan(read_table(spark, folder, "documents"), tokenizer_folder)


def build_sequences(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the token IDs of the sequences planned by ``pack_documents``."""
    pieces_df = _pieces(read_table(spark, folder, "documents"), tokenizer_folder)
    return assemble_sequences(pack_pieces(pieces_df, SEQUENCE_TOKENS))


def report_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's licenses, ``BASE_PHRASES`` positions and permissiveness score."""
    docs_df = read_table(spark, folder, "documents")
    scanned_df = docs_df.select("doc_id", scan_licenses("text").alias("scan")).select(
        "doc_id", "scan.*"
    )
    base_notices = F.filter("notices", lambda notice: notice.phrase.isin(*BASE_PHRASES))
    return scanned_df.withColumn("base", base_notices).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
        "expression",
    )


def report_contamination(
    spark: SparkSession, folder: str, window: int = 10
) -> DataFrame:
    """Count the words covered by benchmark n-grams and the matching items for each document."""
    docs_df, benchmark_df = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs_df, benchmark_df, window).selectExpr(
        "doc_id",
        "n_words",
        "aggregate(spans, 0L, (words, span) -> words + span.end - span.start) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "size(spans) > 0 AS contaminated",
    )


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained on labels outside the held-out fold."""
    docs_df, labels_df = read_training_tables(spark, folder)
    return _score_documents(
        docs_df, QualityModel.fit(docs_df, labels_df).assess("text").score, GOOD_FROM
    )


def group_near_duplicates(
    spark: SparkSession, folder: str, shingle_words: int = 4
) -> DataFrame:
    """Group documents by shingle Jaccard similarity >= 0.8 and mark each group's lowest ID as kept."""
    docs_df = read_table(spark, folder, "documents")
    return find_near_duplicate_groups(docs_df, SimilarityConfig(shingle_words)).drop(
        "text_hash"
    )


def format_preference_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Format the conversations in the ``chosen`` and ``rejected`` tables as training pairs."""
    return format_preferences(
        *(read_table(spark, folder, name) for name in ("chosen", "rejected"))
    )


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on labels outside the held-out fold."""
    docs_df, labels_df = read_training_tables(spark, folder)
    return _score_documents(
        docs_df, ToxicityModel.fit(docs_df, labels_df).assess("text").score, TOXIC_FROM
    )


def _pieces(docs_df: DataFrame, tokenizer_folder: str | None) -> DataFrame:
    tokenizer_path = Path(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_into_pieces(
        docs_df, tokenizer_path.read_text("utf-8"), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )


def _score_documents(docs_df: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored_df = docs_df.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


JOBS = [
    extract_pages,
    score_quality,
    score_toxicity,
    report_licenses,
    group_near_duplicates,
    group_similar_embeddings,
    report_contamination,
    format_preference_pairs,
    pack_documents,
    build_sequences,
    reshard_documents,
]
