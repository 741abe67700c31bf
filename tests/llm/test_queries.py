"""Test the corpus jobs and pipeline on sample, edge-case and empty tables."""

from collections import Counter
from pathlib import Path
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm import queries, query_sql
from tallyhouse.sources.scratch import materialize
from tests.llm.support import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    are_alike,
    create_documents_df,
    create_df,
    generate_near_duplicate_corpus,
    reference_connected_components,
    sha256_hex,
    shingles_of,
    tokenizer_path,
    with_conflicting_columns,
    split_words,
)
from tests.support.tables import assert_same_rows, collect_rows, run_sql


def read_rows_by_id(data_dir: str, table: str, key: str = "doc_id") -> dict[int, dict]:
    return {
        row[key]: row
        for row in pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()
    }


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.embedding_duplicates, query_sql.EMBEDDING_DUPLICATES_SQL),
        (queries.jaccard_duplicates, query_sql.JACCARD_DUPLICATES_SQL),
        (queries.deduplicated_lines, query_sql.DEDUPLICATED_LINES_SQL),
    ],
    ids=["embeddings", "jaccard", "lines"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    assert_same_rows(job(spark, sample_dir), run_sql(sample_dir, statement))


def test_language_id_is_accurate_on_held_out_documents(spark, sample_dir):
    docs = read_rows_by_id(sample_dir, "documents")

    rows = collect_rows(queries.document_languages(spark, sample_dir))

    held_out = [row for row in rows if row["held_out"]]
    assert {row["doc_id"] for row in held_out} == {
        n for n in docs if crc32(b"%d" % n) % 4 == 2
    }
    n_correct = sum(row["lang_pred"] == docs[row["doc_id"]]["lang"] for row in held_out)
    assert len(rows) == len(docs) and n_correct >= 0.98 * len(held_out)


def test_quality_classifier_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = read_rows_by_id(sample_dir, "labels")
    rows = collect_rows(queries.document_quality(spark, sample_dir))

    held_out = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    assert {row["doc_id"] for row in held_out} == {
        n for n in labels if crc32(b"%d" % n) % 3 == 1
    }
    n_correct = sum(
        row["predicted"] == labels[row["doc_id"]]["quality"] for row in held_out
    )
    assert n_correct >= 0.95 * len(held_out)


def test_token_counts_and_digests_match_reference_libraries(spark, sample_dir):
    texts = {
        doc_id: row["text"]
        for doc_id, row in read_rows_by_id(sample_dir, "documents").items()
    }
    tokenizer = Tokenizer.from_file(str(tokenizer_path(queries.COUNTING_TOKENIZER)))
    sp_processor = SentencePieceProcessor(
        model_file=str(tokenizer_path(queries.PIECE_MODEL))
    )

    counts, digests = [], []
    for doc_id, text in texts.items():
        n_tokens = len(tokenizer.encode(text, add_special_tokens=False))
        ids = sp_processor.encode(text)
        counts.append((doc_id, len(text.encode()), n_tokens, n_tokens > 512))
        serialized_ids = ",".join(map(str, ids))
        digests.append(
            (
                doc_id,
                len(ids),
                sha256_hex(serialized_ids),
                sha256_hex(sp_processor.decode(ids)),
            )
        )

    assert sorted(queries.document_token_counts(spark, sample_dir).collect()) == sorted(
        counts
    )
    assert sorted(
        queries.sentence_piece_digests(spark, sample_dir).collect()
    ) == sorted(digests)


def test_archived_duplicates_refer_to_first_page_with_same_payload(spark, tmp_path):
    rows = [
        (7, "https://example.org/", "é"),
        (5, None, "é"),
        (8, "u", None),
        (9, "u", ""),
    ]
    pages_df = create_df(spark, rows, "page_id bigint, url string, html string")
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))

    records = sorted(queries.archived_pages(spark, str(tmp_path)).collect())

    empty_digest = "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert records[2:] == [
        (8, 0, empty_digest, "response", None),
        (9, 0, empty_digest, "revisit", 8),
    ]
    assert records[1] == (7, 2, records[0].payload_digest, "revisit", 5)


def test_source_mix_meets_targets_within_tolerance(spark, sample_dir):
    docs = read_rows_by_id(sample_dir, "documents")
    rows = collect_rows(queries.source_mix(spark, sample_dir))

    sampled_sizes, targets = Counter(), {}
    for row in rows:
        doc = docs[row["doc_id"]]
        assert (
            row["size"] == len(split_words(doc["text"]))
            and row["taken"] <= 3 * row["size"]
        )
        sampled_sizes[doc["source"]] += row["taken"]
        targets[doc["source"]] = row["target"]
    sizes = [row["size"] for row in rows]
    assert sum(targets.values()) == pytest.approx(sum(sizes))
    assert all(
        abs(sampled_sizes[source] - target) <= max(sizes) / 2
        for source, target in targets.items()
    )


def test_pipeline_stages_transform_edge_case_rows_and_preserve_columns(spark, tmp_path):
    # Synthetic data: spam, plus near-duplicates that share a footer.
    spam = [(5000 + i, f"BUY!! NOW!! {i}$$$ " * 30) for i in range(60)]
    non_spam = [
        (n, text and f"{text}\nall rights reserved")
        for n, text in generate_near_duplicate_corpus(6)
    ]
    edge_cases = list(enumerate([*EDGE_CASE_TEXTS, *LONG_TEXTS], 3000))
    sources = ["a", "b", None]
    rows = [
        (n, text, None, sources[len(text or "") % 3])
        for n, text in non_spam + edge_cases + spam
    ]
    labels = [(n, 1) for n, _ in non_spam + edge_cases] + [(n, 0) for n, _ in spam]
    create_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    stage_outputs = []
    input_columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        stage_outputs.append(collect_rows(docs_df))
        assert name == "sentencepiece" or docs_df.columns == input_columns
    quality_filtered, line_deduped, doc_deduped, mixed, encoded = stage_outputs

    assert Counter(row["doc_id"] for row in quality_filtered) == Counter(
        n for n, _ in non_spam + edge_cases
    )
    assert (
        len(
            {row["doc_id"] for row in line_deduped if "reserved" in (row["text"] or "")}
        )
        == 1
    )
    assert all(
        row["n_chars"] == len(row["text"])
        for row in line_deduped
        if row["text"] is not None
    )
    rows_with_words = [row for row in line_deduped if split_words(row["text"])]
    sets = [shingles_of(row["text"]) for row in rows_with_words]
    groups = {
        component_id
        for _, component_id in reference_connected_components(
            range(len(rows_with_words)), sets, are_alike
        )
    }
    assert (
        sum(bool(split_words(row["text"])) for row in doc_deduped)
        == len(groups)
        < len(rows_with_words)
    )
    assert 1 < max(Counter((row["doc_id"], row["text"]) for row in mixed).values()) <= 3
    assert {value for row in mixed for value in list(row.values())[:-5]} == {"mine"}
    expected_digests = (sha256_hex(row["text"].replace("▁", " ")) for row in mixed)
    assert Counter(row["decoded_sha256"] for row in encoded) == Counter(
        expected_digests
    )


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, [], "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
