"""Predefined queries that apply each operator to a full table, read from ``NAME.parquet`` in a data directory.

When an operator rewrites text and its output is exactly specified, the query returns digests of that text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardshelf.llm.chunk_dedup import remove_repeated_chunks
from cardshelf.llm.context_mixing import train_context_model, score_contexts
from cardshelf.llm.corpus import in_fold
from cardshelf.llm.decontamination import find_contamination
from cardshelf.llm.embedding_dedup import link_embeddings
from cardshelf.llm.language_id import identify_language, train_language_profiles
from cardshelf.llm.line_dedup import remove_frequent_lines
from cardshelf.llm.near_dedup import near_duplicate_classes
from cardshelf.llm.packing import pack_pieces
from cardshelf.llm.suffix_dedup import remove_repeated_substrings
from cardshelf.llm.tokenization import default_tokenizer_path, tokenize
from cardshelf.llm.unigram import count_tokens, score_unigrams
from cardshelf.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``benchmark``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen chunks removed, along with removal counts."""
    cleaned = remove_repeated_chunks(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "text",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    flagged = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of five folds is ``held_out`` when training the profiles."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(5, 0)
    )
    predictions = identify_language(
        docs, train_language_profiles(docs.filter(~F.col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with context-mixing and unigram models. One of seven folds is ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", in_fold(7, 2).alias("held_out"), "text"
    )
    train_docs = docs.filter(~F.col("held_out"))
    scored = score_unigrams(
        score_contexts(docs, train_context_model(train_docs)), count_tokens(train_docs)
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents, and return line counts and a digest of the remaining text."""
    cleaned = remove_frequent_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative to keep."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings, and return removal counts and a digest of the remaining bytes."""
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("remainder", 256).alias("kept_sha256"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack tokenized documents into 2048-token sequences and return the position of each piece."""
    pieces = tokenize(
        read_table(spark, data_dir, "documents"), default_tokenizer_path()
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, and its connected component."""
    return link_embeddings(read_table(spark, data_dir, "embeddings"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to a model trained on the URLs they match."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


QUERIES = (
    chunk_dedup,
    benchmark_contamination,
    document_languages,
    language_model_scores,
    line_dedup,
    near_duplicates,
    substring_dedup,
    packed_documents,
    embedding_duplicates,
    url_verdicts,
)
