"""Tests for the corpus queries and pipeline, using the sample corpus and an empty corpus."""

import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from tests.helpers import row_counts, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    make_prose,
    with_conflicting_columns,
)
from zoneflow.llm import queries
from zoneflow.session import run_in_parallel, create_small_dataframe


@pytest.fixture(scope="module")
def database(sample_dir):
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
        )
    return connection


@pytest.fixture(scope="module")
def tokens(database, ids_of) -> dict[int, np.ndarray]:
    texts = database.sql(
        "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ).fetchall()
    return {doc_id: np.array(ids_of(text), "<u4") for doc_id, text in texts}


@pytest.mark.parametrize("name", ["url_verdicts", "text_duplicates", "archived_pages"])
def test_query_matches_reference_sql(spark, sample_dir, database, name):
    result_df = getattr(queries, name)(spark, sample_dir)
    expected = database.sql(getattr(queries, f"{name.upper()}_SQL"))
    assert result_df.columns == list(expected.columns) and row_counts(
        result_df
    ) == Counter(expected.fetchall())


def test_stored_tokens_match_tokenizer_output(spark, sample_dir, tokens):
    offsets = np.cumsum([0, *map(len, tokens.values())])
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(ids))
        for (doc_id, ids), offset in zip(tokens.items(), offsets)
    ]
    assert sorted(collect_rows(queries.stored_tokens(spark, sample_dir))) == expected


def test_packed_pieces_cover_documents_with_minimal_padding(spark, sample_dir, tokens):
    tokens_per_doc = Counter()
    tokens_per_sequence = Counter()
    for piece in sorted(queries.packed_pieces(spark, sample_dir).collect()):
        assert piece.start == tokens_per_doc[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            tokens[piece.doc_id][piece.start :][: piece.length]
        )
        tokens_per_doc[piece.doc_id] += piece.length
        tokens_per_sequence[piece.sequence_id] += piece.length
    assert tokens_per_doc == {doc_id: len(ids) for doc_id, ids in tokens.items()}
    assert (
        sum(
            length not in (512, 1024, 2048, 4096)
            for length in tokens_per_sequence.values()
        )
        <= 1
    )


def test_quality_predictions_are_accurate_on_held_out_labels(
    spark, sample_dir, database
):
    labels = dict(database.sql("SELECT doc_id, quality FROM labels").fetchall())
    scored_rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in labels
    ]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.95
    )


def test_held_out_labels_are_excluded_from_training(spark, make_corpus):
    held_out_ids = [
        doc_id for doc_id in range(200) if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    corpus_dir = make_corpus(
        documents=[
            {"doc_id": doc_id, "text": "the same words"} for doc_id in range(200)
        ],
        labels=[{"doc_id": doc_id, "quality": 0} for doc_id in held_out_ids],
    )
    assert row_counts(
        queries.quality_scores(spark, corpus_dir), "score", "predicted"
    ) == {(0.5, 1): 200}


def test_shards_are_balanced_and_contain_all_texts(spark, sample_dir, database):
    texts = {
        doc_id: text.encode()
        for doc_id, text in database.sql(
            "SELECT doc_id, text FROM documents"
        ).fetchall()
    }
    rows = sorted(queries.document_shards(spark, sample_dir).collect())
    assert [row[:3] for row in rows] == [
        (key, len(text) + 1, zlib.crc32(text)) for key, text in sorted(texts.items())
    ]
    shard_sizes = np.bincount([row.shard for row in rows], [row.size for row in rows])
    assert len(shard_sizes) == 16 and shard_sizes.max() < 1.01 * shard_sizes.min()


def test_url_verdicts_and_shards_need_no_python_worker(spark, sample_dir):
    status_store = spark._jsparkSession.sharedState().statusStore()
    spark.range(1).count()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    first_execution_id = status_store.executionsList().last().executionId() + 1
    for query in (queries.url_verdicts, queries.document_shards):
        query(spark, sample_dir).collect()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    execution_ids = range(
        first_execution_id, status_store.executionsList().last().executionId() + 1
    )
    plans = [
        status_store.execution(execution_id).get().physicalPlanDescription()
        for execution_id in execution_ids
    ]
    assert len(plans) > 5 and not re.search(
        "Python|Pandas|Arrow|ExistingRDD|NestedLoop|Cartesian", "".join(plans)
    )


def test_empty_corpus_returns_empty_results(spark, make_corpus):
    corpus_dir = make_corpus()
    jobs = [
        queries.embedding_duplicates,
        queries.nearest_embeddings,
        queries.packed_pieces,
        queries.quality_scores,
        queries.url_verdicts,
        queries.stored_tokens,
        queries.document_shards,
        queries.text_duplicates,
        queries.archived_pages,
        queries.source_mix,
        corpus_pipeline.run,
    ]
    assert run_in_parallel(
        spark, [lambda job=job: job(spark, corpus_dir).collect() for job in jobs]
    ) == [[]] * len(jobs)


def test_pipeline_applies_every_stage(spark, make_corpus, ids_of):
    texts = {doc_id: make_prose(doc_id, 100) for doc_id in range(300)}
    # Synthetic low-quality texts and duplicates for the pipeline to remove.
    low_quality = {
        doc_id: make_prose(doc_id, 60).upper().replace(" ", "!! ")
        for doc_id in range(300, 380)
    }
    duplicates = {
        400 + doc_id: texts[doc_id] + " again" * (doc_id % 2) for doc_id in range(100)
    }
    corpus_dir = make_corpus(
        documents=[
            {
                "doc_id": doc_id,
                "text": text,
                "source": "small" if doc_id % 5 == 0 else "large",
            }
            for doc_id, text in (texts | low_quality | duplicates).items()
        ],
        labels=[
            {"doc_id": doc_id, "quality": int(doc_id in texts)}
            for doc_id in range(0, 380, 2)
        ],
    )
    tokens_by_doc = {}
    for piece in sorted(corpus_pipeline.run(spark, corpus_dir).collect()):
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    assert tokens_by_doc == {doc_id: ids_of(texts[doc_id]) for doc_id in tokens_by_doc}
    assert Counter(doc_id % 5 == 0 for doc_id in tokens_by_doc) == {
        True: 60,
        False: 120,
    }


def test_stages_preserve_columns_of_edge_case_rows(spark, make_corpus):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (20, "ONE"),
        (21, make_prose(0, 30_000)),
        (None, "no id"),
    ]
    docs_df = create_small_dataframe(
        spark, ((*row, None, None, None) for row in rows), SCHEMAS["documents"]
    )
    docs_df, corpus_dir = with_conflicting_columns(docs_df), make_corpus()
    results = {
        name: stage(spark, docs_df, corpus_dir)
        for name, stage in corpus_pipeline.STAGES
    }
    assert row_counts(results["quality"]) == row_counts(docs_df)
    assert row_counts(results["near_duplicates"]) == row_counts(
        docs_df.filter(col("doc_id") != 20).distinct()
    )
    assert results["mixing"].columns == docs_df.columns and row_counts(
        results["mixing"]
    ) == row_counts(docs_df)
    assert set(collect_rows(results["packing"], "doc_id")) == {
        row[:1] for row in rows[:-1]
    }
