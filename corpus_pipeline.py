"""Build training token files from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus's Parquet tables. Every
stage except the last returns rows of ``docs`` with all columns preserved.

    spark-submit corpus_pipeline.py /data/corpus /data/tokens
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook import build_session
from closebook.llm import decontamination, mixing, quality, queries, simhash
from closebook.scratch import materialize, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are more likely clean prose than junk or toxic.

    Null and blank texts are dropped, and long texts are scored without truncation. Duplicate rows are all kept or all
    dropped, and ids may be null. Extra columns pass through regardless of name. Empty input returns no rows.
    """
    return quality.filter_by_quality(
        docs, queries.train_quality_model(spark, sf_dir), queries.CLEAN_GRADE
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each SimHash group.

    Long texts are hashed without truncation, and null and blank texts form one group. Duplicate rows collapse to one.
    Extra columns pass through regardless of name. Empty input returns no rows.
    """
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item.

    Null and empty texts are kept, and long texts are searched without truncation. Duplicate rows are all kept or all
    dropped, and ids may be null. Extra columns pass through regardless of name. Empty input returns no rows.
    """
    return decontamination.drop_contaminated(
        docs, queries.read_benchmark_items(spark, sf_dir)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target weight. A document appears once each time it is sampled.

    Null and blank texts count as zero words, and long texts are never truncated. Duplicate rows are sampled together.
    Extra columns pass through regardless of name. Empty input returns no rows.
    """
    doc_size = mixing.word_count(F.col("text"))
    doc_weight = mixing.prose_weight(F.col("text"))
    source_weights = mixing.assign_cyclic_weights(docs, queries.WEIGHT_CYCLE)
    return mixing.repeat_documents(
        mixing.mix_sources(
            docs, source_weights, doc_size, doc_weight, max_epochs=queries.MAX_EPOCHS
        )
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write every row, including duplicates, to token files and return each row's position, length and checksum.

    A null or empty text is encoded as just the end token, and a very long text gets its own block. Rows with a null id
    come first. Extra columns are ignored. Empty input writes no files and returns no rows.
    """
    return queries.store_tokens(docs, folder)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results in the shared scratch directory.

    Token files are written to ``output_dir``, which must be new, or to the scratch directory by default.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    *transform_stages, (_, write_stage) = STAGES
    for _, stage in transform_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return write_stage(spark, docs, sf_dir, output_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("tokens", help="a new folder for the token files")
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        doc_count, token_count = (
            run(spark, args.corpus, args.tokens)
            .agg(F.count("*"), F.sum("n_tokens"))
            .first()
        )
    print(
        f"Wrote {token_count or 0:,} tokens of {doc_count:,} documents to {args.tokens}."
    )


if __name__ == "__main__":
    main()
