"""Build a mixed, tokenized training corpus from raw documents.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
preserve the input columns except the last, which returns token ids.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.line_dedup import drop_repeated_lines
from tallyhouse.llm.mixing import apply_mix
from tallyhouse.llm.queries import (
    encode_documents,
    ensure_parallelism,
    plan_document_mix,
    train_quality_classifier,
    read_table,
)
from tallyhouse.session import build_session
from tallyhouse.sources.scratch import Scratch, materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and drop documents scoring below 0.5.

    Null text is scored as an empty string, and duplicate rows are kept or dropped together. If
    there are no usable labels, all documents are kept.
    """
    return train_quality_classifier(docs, sf_dir).keep_good(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across documents and recompute ``n_chars``.

    A shared line is kept only in the first document that contains it. No rows are dropped, even if
    their text becomes empty. Null text stays null.
    """
    deduped_df = _unwrap_documents(drop_repeated_lines(_wrap_documents(docs)))
    return deduped_df.withColumn("n_chars", length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (Jaccard threshold 0.75).

    Documents with no words are not clustered and are kept. Rows with the same id and text are
    deduplicated.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, with zero to three copies of each.

    Documents with no words are dropped. Documents with no source are grouped as a separate source.
    """
    return _unwrap_documents(apply_mix(plan_document_mix(_wrap_documents(docs))))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return SentencePiece ids and their digests for each row. Null or empty text yields no ids."""
    return encode_documents(docs)


STAGES = [
    ("quality_filter", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input yields an empty result.

    Each stage's output is materialized as Parquet on shared storage, so losing an executor never
    recomputes an earlier stage. Intermediate results are cleaned up before returning.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.materialize(stage(spark, ensure_parallelism(docs), sf_dir))
        return materialize(last_stage(spark, ensure_parallelism(docs), sf_dir))


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the row in a struct to avoid column name collisions."""
    metadata = struct("*").withField("text", lit(None).cast("string"))
    return docs.select("doc_id", "text", "source", metadata.alias("document"))


def _unwrap_documents(wrapped_df: DataFrame) -> DataFrame:
    document = col("document").withField("text", col("text"))
    return wrapped_df.select(document.alias("document")).select("document.*")


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
