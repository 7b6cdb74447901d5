"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All stages except the last preserve their input columns. IDs and texts may be null or
duplicated, and empty input produces empty output.

    spark-submit corpus_pipeline.py hdfs:///tables hdfs:///sequences
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardshelf.llm.corpus import transform_preserving_columns
from cardshelf.llm.decontamination import find_contamination
from cardshelf.llm.language_id import identify_language, train_language_profiles
from cardshelf.llm.line_dedup import remove_frequent_lines
from cardshelf.llm.near_dedup import drop_near_duplicates
from cardshelf.llm.packing import assemble_sequences, pack_pieces
from cardshelf.llm.queries import read_table
from cardshelf.llm.tokenization import default_tokenizer_path, tokenize
from cardshelf.session import build_session
from cardshelf.workspace import store

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in ``lang``.

    If no document has a language label, only documents without letters are dropped.
    """
    profiles = train_language_profiles(docs)
    return transform_preserving_columns(
        docs, lambda df: identify_language(df, profiles).filter("recognized")
    )


def drop_frequent_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents and recompute ``n_chars``. Documents left empty are kept."""
    cleaned_df = transform_preserving_columns(docs, remove_frequent_lines)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each cluster."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return transform_preserving_columns(
        docs,
        lambda df: find_contamination(df, benchmark).filter(~F.col("contaminated")),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document segment, with its token IDs and its position in a 2048-token sequence."""
    return pack_pieces(
        tokenize(docs, default_tokenizer_path()).withColumn("ids_crc32", F.crc32("ids"))
    )


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_frequent_lines),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output to Parquet and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on a directory of input tables and write the assembled sequences."""
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack documents into training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data_dir)).write.parquet(args.output)


if __name__ == "__main__":
    main()
