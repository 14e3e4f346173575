"""The corpus operators applied to whole stored tables, each as ``fn(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presslake.llm import (
    byte_pairs,
    decontamination,
    language,
    line_quality,
    main_text,
    ranked_search,
    shingle_join,
    token_files,
    top_k,
    toxicity,
)
from presslake.session import read_table


def id_fold(folds: int) -> Column:
    """The fold of a document: the crc32 of its id's text, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 highest inner products of every fiftieth vector with all others, on whole-number components."""
    vectors = read_table(spark, tables_dir, "embeddings")
    vectors = vectors.select("vec_id", top_k.integer_components(F.col("embedding")).alias("vector"))
    found = top_k.top_k_search(vectors, F.col("vec_id") % 50 == 0, k=5)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of the first of five folds."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(id_fold(5) != 0)
    scored = toxicity.score_toxicity(documents, toxicity.train_toxicity(documents, labels))
    return scored.select(
        "doc_id", (id_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every stored page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages)


def token_file_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents to seekable token files and describe each one as read back from them."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_files.read_token_digests(token_files.write_token_files(documents, tokenizer, end_id=2))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw the languages of the third of four folds."""
    documents = read_table(spark, tables_dir, "documents")
    model = language.train_language(documents.where(id_fold(4) != 2))
    found = language.detect_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", (id_fold(4) == 2).alias("held_out"), "lang_pred", "score", "lang_shares")


def byte_pair_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document by byte-level ranks, decode it again, and describe both results."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_pairs.token_digests(read_table(spark, tables_dir, "documents").select("doc_id", "text"), path)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by at least 90 % common three-word shingles."""
    return shingle_join.similar_documents(read_table(spark, tables_dir, "documents"), share=90, words=3)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents hold, exactly or reworded."""
    return decontamination.find_benchmark(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def cleaned_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the quality rules count in every document, and whether enough of it passes line by line."""
    judged = line_quality.clean_by_lines(read_table(spark, tables_dir, "documents"))
    return judged.drop("clean_text")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    items = read_table(spark, tables_dir, "benchmark").withColumnRenamed("item_id", "query_id")
    found = ranked_search.ranked_search(read_table(spark, tables_dir, "documents"), items, k=20)
    return found.withColumnRenamed("query_id", "item_id")
