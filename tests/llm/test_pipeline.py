"""Integration tests for the five pipeline stages, and for every query on an empty corpus."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import (
    SCHEMA,
    make_document,
    write_data_dir,
    make_documents,
    generate_text,
)
from tests.results import rows, values
from trailwatch.llm import queries
from trailwatch.sources.scratch import materialize

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, many_partitions):
    bodies = [generate_text(120, seed) for seed in range(60)]
    # A made-up word stands in for a toxic term.
    toxic_bodies = [
        f"{generate_text(30, 100 + n)} quwyx {generate_text(30, 200 + n)}"
        for n in range(15)
    ]
    texts = [
        f"{body}\nPage {n} of the archive"
        for n, body in enumerate([*bodies, *toxic_bodies])
    ]
    docs = make_documents(
        [*texts, bodies[5].upper(), None, "", "Page 9 of the archive"]
    )
    docs += [docs[7], make_document(100, generate_text(30_000, 300), None, None)]
    labels = pa.table([range(75), [0] * 60 + [1] * 15], schema=LABELS_SCHEMA)
    data_dir = write_data_dir(tmp_path, docs, labels=labels)

    df = queries.read_table(spark, data_dir, "documents").selectExpr("*", "1 AS score")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, df, data_dir)
        results.append(rows(result_df))
        df = materialize(result_df)
    assert all(list(result[0]) == SCHEMA.names for result in results[:-1])
    assert all(
        row["n_chars"] == len(row["text"])
        for row in results[1]
        if row["text"] is not None
    )

    results[-1].sort(key=lambda row: row["position"])
    filtered_ids, trimmed_ids, deduped_ids, mixed_ids, encoded_ids = (
        [row["doc_id"] for row in r] for r in results
    )
    assert (
        sorted(filtered_ids)
        == sorted(trimmed_ids)
        == sorted([*range(60), 7, 75, 76, 77, 78, 100])
    )
    assert [
        row["doc_id"] for row in results[1] if "archive" in (row["text"] or "")
    ] == [0]
    assert sorted(deduped_ids) == [*range(60), 76, 100]
    assert sorted(mixed_ids) == sorted([*range(60), *range(60), 100])
    assert encoded_ids == mixed_ids
    assert all(len(row["ids"]) == row["n_tokens"] > 0 for row in results[-1])


def test_stages_chain_without_materializing_and_ignore_conflicting_columns(
    spark, tmp_path
):
    conflicting_cols = "document original key rank position file base ids fingerprint _metadata".split()
    texts = [f"{generate_text(20, n)}\nPage {n} of the archive" for n in range(8)]
    data_dir = write_data_dir(tmp_path, make_documents([*texts, texts[1], None, ""]))
    df = queries.read_table(spark, data_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[1:]:
        df = stage(
            spark,
            df.withColumns(dict.fromkeys(conflicting_cols, lit("extra"))),
            data_dir,
        )
    positions, doc_ids = zip(*values(df, "position", "doc_id"))
    assert positions == tuple(range(12)) and set(doc_ids) == set(range(8))


def test_removes_duplicate_when_original_keeps_recurring_passage(spark, tmp_path):
    texts = [f"{generate_text(60, seed)}\n{generate_text(60, 99)}" for seed in range(8)]
    data_dir = write_data_dir(tmp_path, make_documents([*texts, texts[0], texts[3]]))
    docs_df = queries.read_table(spark, data_dir, "documents")
    trimmed_df = materialize(
        corpus_pipeline.drop_template_lines(spark, docs_df, data_dir)
    )
    deduped_df = corpus_pipeline.drop_near_duplicates(spark, trimmed_df, data_dir)
    assert values(deduped_df, "doc_id") == list(range(8))


def test_fully_removes_near_duplicates_and_keeps_unique_lines_of_other_texts(
    spark, tmp_path
):
    first = generate_text(200, 1)
    second = generate_text(90, 2)
    short = generate_text(30, 3)
    unique = generate_text(15, 4)
    original = f"{first}\n{second}\n{short}"
    other_texts = [f"{first}\n{generate_text(8, 5)}", f"{second}\n{short}\n{unique}"]
    near_duplicates = [f"{original} indeed", f"{first}\nwell {second}\n{short}"]
    data_dir = write_data_dir(
        tmp_path,
        make_documents([original, *other_texts, "", *near_duplicates, original]),
    )
    docs_df = queries.read_table(spark, data_dir, "documents")
    trimmed_df = materialize(
        corpus_pipeline.drop_template_lines(spark, docs_df, data_dir)
    )
    deduped_df = corpus_pipeline.drop_near_duplicates(spark, trimmed_df, data_dir)
    expected = [original, generate_text(8, 5), f"{short}\n{unique}", ""]
    assert values(deduped_df, "doc_id", "text") == list(enumerate(expected))


def test_keeps_unique_lines_in_heavily_overlapping_documents(spark, tmp_path):
    passage = generate_text(400, 1)
    prefix = generate_text(125, 2)
    unique_lines = "\n".join(
        ["Hi", *(generate_text(11, seed) for seed in range(10, 20))]
    )
    similar_line = f"{prefix} {generate_text(75, 3)}"
    suffixes = [f"{prefix} {generate_text(75, 4)}", unique_lines, similar_line]
    data_dir = write_data_dir(
        tmp_path, make_documents(f"{passage}\n{suffix}" for suffix in suffixes)
    )
    docs_df = queries.read_table(spark, data_dir, "documents")
    trimmed = values(
        corpus_pipeline.drop_template_lines(spark, docs_df, data_dir), "doc_id", "text"
    )
    assert trimmed[1:] == [(1, unique_lines), (2, similar_line)]


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_components,
        queries.bpe_round_trip,
        queries.predicted_languages,
        queries.quality_verdicts,
        queries.deduplicated_lines,
        queries.stored_token_ids,
        queries.toxicity_scores,
        queries.source_mix,
        queries.shard_assignments,
        queries.nearest_neighbours,
        queries.benchmark_matches,
        queries.embedding_clusters,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    tables = {
        "labels": LABELS_SCHEMA.empty_table(),
        "embeddings": EMBEDDINGS_SCHEMA.empty_table(),
    }
    tables["benchmark"] = pa.schema(
        {"item_id": pa.int64(), "text": pa.string()}
    ).empty_table()
    assert rows(query(spark, write_data_dir(tmp_path, [], **tables))) == []
