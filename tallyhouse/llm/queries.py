"""Jobs that run the corpus operators on a data directory with production settings."""

import os
import posixpath
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    substring_index,
    to_json,
)

from tallyhouse.llm.embedding_dedup import group_embeddings
from tallyhouse.llm.jaccard_join import group_by_jaccard
from tallyhouse.llm.language_id import fit_language_identifier
from tallyhouse.llm.line_dedup import drop_repeated_lines
from tallyhouse.llm.minhash import group_by_minhash
from tallyhouse.llm.mixing import cyclic_weights, plan_mix
from tallyhouse.llm.quality import MIN_SCORE, QualityClassifier
from tallyhouse.llm.sentence_pieces import SentencePieceCodec
from tallyhouse.llm.text_statistics import word_count_and_prose_share
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.warc import (
    deduplicate_records,
    resolve_revisits,
    build_response_records,
)
from tallyhouse.llm.warc_files import RESPONSE, REVISIT, read_archives, write_archives
from tallyhouse.sources.scratch import make_unique_path, materialize

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 512
SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a stored table if it has too few partitions to use all cluster cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count, duplicate group and keep flag at cosine similarity 0.9."""
    groups = group_embeddings(read_table(spark, data_dir, "embeddings"))
    return groups.select("vec_id", "n_links", "component_id", "kept", "copy_of")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter out of training for evaluation."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    identifier = fit_language_identifier(docs.filter(~held_out))
    prediction = identifier.predict("text").alias("found")
    return docs.select("doc_id", held_out.alias("held_out"), prediction).select(
        "doc_id",
        "held_out",
        col("found.best").alias("lang_pred"),
        "found.score",
        "found.cross_entropy",
        "found.rejected",
    )


def jaccard_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact link counts and groups at Jaccard similarity 0.75 over five-word shingles."""
    return group_by_jaccard(_read_documents(spark, data_dir))


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using MinHash LSH followed by exact verification."""
    return group_by_minhash(_read_documents(spark, data_dir))


def train_quality_classifier(docs: DataFrame, data_dir: str) -> QualityClassifier:
    """Train a quality classifier on the labels in ``data_dir``, holding out one third."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return QualityClassifier.fit(docs, labels.filter(~_in_fold(1, of=3)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    docs = _read_documents(spark, data_dir)
    score = train_quality_classifier(docs, data_dir).score("text")
    scored = docs.select(
        "doc_id", _in_fold(1, of=3).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return line counts and the remaining text's digest."""
    docs = drop_repeated_lines(_read_documents(spark, data_dir))
    return docs.select(
        "doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256")
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, flagging those over the 512-token context limit."""
    counts = _read_documents(spark, data_dir).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        count_tokens("text", _tokenizer(tokenizer_dir, COUNTING_TOKENIZER)).alias(
            "n_tokens"
        ),
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then list the stored records."""
    archive_dir = output_dir or make_unique_path(spark, "archives")
    records = build_response_records(read_table(spark, data_dir, "pages"))
    write_archives(deduplicate_records(records), archive_dir)

    stored = read_archives(spark, archive_dir).filter(
        col("record_type").isin(RESPONSE, REVISIT)
    )
    size = length("payload").cast("bigint").alias("payload_bytes")
    headers = stored.select(
        "page_id", "record_id", "record_type", "date", "payload_digest", size
    )
    return resolve_revisits(materialize(headers)).select(
        "page_id",
        coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode documents to SentencePiece ``ids``, with digests of the ids and the decoded text."""
    codec = SentencePieceCodec(_tokenizer(tokenizer_dir, PIECE_MODEL))
    encoded = docs.select("doc_id", codec.round_trip("text").alias("coded"))
    ids = col("coded.ids")
    return encoded.select(
        "doc_id",
        F.size(ids).cast("bigint").alias("n_tokens"),
        _sha256(btrim(to_json(ids), lit("[]"))).alias("ids_sha256"),
        _sha256("coded.decoded").alias("decoded_sha256"),
        ids,
    )


def sentence_piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    return encode_documents(_read_documents(spark, data_dir), tokenizer_dir).drop("ids")


def plan_document_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with the corpus word count as its budget, weighted toward prose-like documents."""
    stats = word_count_and_prose_share("text")
    weighting = cyclic_weights(SOURCE_WEIGHTS)
    return plan_mix(docs, weighting, size=stats["words"], quality=stats["prose_share"])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the mix, with its source's size and target."""
    sampled_words = (col("size") * col("repeats")).alias("taken")
    plan = plan_document_mix(_read_documents(spark, data_dir))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "repeats"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the id's CRC-32 modulo ``of`` equals ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _sha256(text: Column | str) -> Column:
    return sha2(coalesce(text, lit("")), 256)


def _tokenizer(tokenizer_dir: str | None, name: str) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
