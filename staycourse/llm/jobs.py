"""Corpus jobs, each of which applies one operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycourse.cluster import spread
from staycourse.llm import (
    decontamination,
    embedding_duplicates,
    language_model,
    main_text,
    near_duplicates,
    packing,
    toxicity,
    word_pieces,
)
from staycourse.llm.token_ids import vocabulary_path
from staycourse.sources.tables import table_path

SEQUENCE_TOKENS = 2048
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_VOCABULARY = "byte_bpe_50k.tiktoken"

# Documents are hashed into five folds by id. Each model holds out one fold for testing.
TOXICITY_TEST_FOLD = 0
LANGUAGE_TEST_FOLD = 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory without transforming it."""
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(fold: int) -> Column:
    """Return a predicate for whether ``doc_id`` is in the given fold. Null ids are in no fold."""
    return F.expr(f"crc32(string(doc_id)) % 5 <=> {fold}")


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labelled documents outside the test fold."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~in_fold(TOXICITY_TEST_FOLD)
    )
    return toxicity.train_toxicity(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document chunk's packed position, with a checksum in place of its token ids."""
    tokenizer_path = vocabulary_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks = packing.split_documents(docs, tokenizer_path, SEQUENCE_TOKENS)
    checksummed = chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return packing.pack(checksummed, SEQUENCE_TOKENS)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.95 and count their neighbours."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return embedding_duplicates.group_similar_vectors(vectors, threshold=0.95)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose two-word shingles have a Jaccard similarity of at least 80%."""
    config = near_duplicates.SimilarityConfig(shingle_words=2, percent=80)
    return near_duplicates.group_near_duplicates(
        _read_documents(spark, data_dir), config
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    scored = toxicity.score_toxicity(
        _read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    held_out = in_fold(TOXICITY_TEST_FOLD).alias("held_out")
    return scored.select(
        "doc_id", held_out, "score", F.expr("int(score >= 0.5) AS predicted")
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences, heuristically minimising their number."""
    return packing_plan(_read_documents(spark, data_dir), tokenizer_dir)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = main_text.extract_main_text(spread(pages, "page_id"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a model trained without the test fold."""
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", in_fold(LANGUAGE_TEST_FOLD)
    )
    model = language_model.train_language_model(docs.filter("NOT held_out"))
    train_tokens = F.lit(model.vocabulary.total).cast("bigint").alias("train_tokens")
    scored = language_model.score_texts(docs, model)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words and greedily matched subword tokens in each document."""
    vocab_path = vocabulary_path(COUNTING_VOCABULARY, tokenizer_dir)
    counter = word_pieces.PieceCounter.from_file(vocab_path)
    return word_pieces.count_tokens(_read_documents(spark, data_dir), counter).drop(
        "text"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the words and benchmark items that each document matches by 10-gram overlap."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    annotated = decontamination.find_contamination(
        _read_documents(spark, data_dir), benchmark, window=10
    )
    return annotated.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return spread(docs, "doc_id")
