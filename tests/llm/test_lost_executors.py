"""Tests that results are unchanged when part of the shuffle output is lost and recomputed."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.llm.corpus import create_docs_df, make_documents, generate_text
from trailwatch.llm import (
    clustering,
    jaccard,
    lexical_search,
    line_dedup,
    mixing,
    queries,
    sharding,
    simhash,
)

OPERATORS = {
    "near duplicates": simhash.drop_near_duplicates,
    "recurring lines": line_dedup.drop_recurring_lines,
    "mixing": lambda df: mixing.mix_sources(df, **queries.MIX_OPTIONS),
    "sharding": lambda df: sharding.assign_shards(df, 5),
    "search": lambda df: lexical_search.search(
        lexical_search.build_index(df), df.withColumnRenamed("doc_id", "item_id"), 3
    ),
    "clustering": lambda df: clustering.cluster_vectors(
        df.selectExpr("doc_id AS vec_id", "array(doc_id, n_chars) AS embedding"), 3, 2
    ).members,
    "similar texts": jaccard.jaccard_components,
}


def assert_survives_shuffle_loss(df: DataFrame) -> int:
    """Assert equal rows after losing every other map output; return the number recomputed."""
    sc = df.sparkSession._jsc.sc()
    tracker = sc.env().mapOutputTracker()
    block_manager = sc.env().blockManager()
    first_shuffle_id = sc.newShuffleId()
    expected = sorted(map(repr, df.collect()))
    shuffle_ids = range(first_shuffle_id, sc.newShuffleId())
    for shuffle_id in shuffle_ids:
        for map_index in range(0, tracker.getNumAvailableOutputs(shuffle_id), 2):
            tracker.unregisterMapOutput(
                shuffle_id, map_index, block_manager.shuffleServerId()
            )
    remaining_outputs = sum(map(tracker.getNumAvailableOutputs, shuffle_ids))
    assert sorted(map(repr, df.collect())) == expected
    return sum(map(tracker.getNumAvailableOutputs, shuffle_ids)) - remaining_outputs


@pytest.mark.parametrize("operator", OPERATORS)
def test_materialized_tables_and_results_survive_shuffle_loss(
    spark, many_partitions, monkeypatch, operator
):
    recomputed_counts = []
    write_parquet = DataFrameWriter.parquet

    def check_and_write(writer: DataFrameWriter, path: str) -> None:
        recomputed_counts.append(assert_survives_shuffle_loss(writer._df))
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)
    docs = make_documents(
        [
            None,
            "",
            *(f"{generate_text(40, n % 25)}\nPage {n} of many" for n in range(40)),
        ]
    )
    result_df = OPERATORS[operator](create_docs_df(spark, [*docs, *docs[:6]]))
    assert assert_survives_shuffle_loss(result_df) + sum(recomputed_counts) > 0
