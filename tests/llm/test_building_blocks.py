"""Tests for word splitting, the word cache, prefix sums and the skew join."""

from __future__ import annotations

import gc
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from tests.llm.workers import live_caches
from tests.results import values
from trailwatch.llm import texts
from trailwatch.llm.tables import skew_join, with_prefix_sums
from trailwatch.llm.toxicity import ToxicityTagger, score_toxicity


@settings(deadline=None, database=None)
@given(st.lists(st.text(" \n aé😀"), min_size=1))
def test_split_words_is_lossless(batch):
    words, offsets = texts.split_words(pa.array(["skipped ", *batch])[1:])
    assert [
        "".join(words[start:end].to_pylist()) for start, end in pairwise(offsets)
    ] == batch


def test_batch_slices_cover_each_text_exactly_once(monkeypatch):
    monkeypatch.setattr(texts, "SLICE_BYTES", 4)
    batch = pa.array(["", "abc", "de", "x" * 20, "", "y"])
    actual = [
        batch[batch_slice].to_pylist() for batch_slice in texts.iter_batch_slices(batch)
    ]
    assert actual == [["", "abc", "de"], ["x" * 20], ["", "y"]]


@pytest.mark.parametrize(("max_bytes", "computed"), [(1 << 20, 3), (0, 6)])
def test_word_cache_results_are_independent_of_cache_size(max_bytes, computed):
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words)
        return pa.array(map(len, words), pa.int64())

    cache = texts.WordCache(compute_lengths, max_bytes)
    for batch in (["a", "bb", "a"], [], ["ccc", "a"], ["bb", "ccc"]):
        cached_values, indices = cache.look_up(pa.array(batch, pa.large_string()))
        assert cached_values.take(indices).to_pylist() == [len(word) for word in batch]
    assert len(cache_misses) == computed


def test_full_cache_frees_evicted_entries_and_keeps_oldest_words():
    max_bytes, cache_misses = 1 << 20, []

    def parse_ints(words):
        cache_misses.extend(words)
        return pa.array(map(int, words), pa.int64())

    gc.collect()
    cache = texts.WordCache(parse_ints, max_bytes)
    baseline_bytes = pa.total_allocated_bytes()

    def look_up(keys):
        cached_values, indices = cache.look_up(
            pa.array(map(str, keys), pa.large_string())
        )
        return cached_values.take(indices).to_pylist()

    batch_sizes = [500] * 150 + [30_000] * 3
    for start, end in pairwise(accumulate(batch_sizes, initial=0)):
        keys = [*range(start, end), *range(0, end, 997)]
        assert look_up(keys) == keys
        # Allow 10% overhead for buffer padding.
        assert pa.total_allocated_bytes() - baseline_bytes < 1.1 * max_bytes
    assert cache_misses.count("0") == 1


def test_worker_releases_previous_model_before_next_job(spark):
    num_tasks = 4 * spark.sparkContext.defaultParallelism
    docs_df = spark.range(num_tasks, numPartitions=num_tasks).selectExpr(
        "string(id) AS text"
    )
    assert len(values(score_toxicity(docs_df, ToxicityTagger()), "score")) == num_tasks
    cache_counts_df = texts.with_text_udf_columns(docs_df, live_caches, "caches long")
    assert values(cache_counts_df, "caches") == [0] * num_tasks


@pytest.mark.parametrize("by", [None, "part"])
def test_prefix_sums_accumulate_across_partitions(spark, many_partitions, by):
    df = spark.range(300).selectExpr(
        "id", "nullif(least(id % 5, 2), 0) AS part", "1 AS bases"
    )
    result_df = with_prefix_sums(df, ["id"], {"before": col("id")}, by)
    group_keys = [min(n % 5, 2) if by else 0 for n in range(300)]
    expected = [
        (n, sum(m for m in range(n) if group_keys[m] == group_keys[n]))
        for n in range(300)
    ]
    assert values(result_df, "id", "before") == expected
    assert result_df.columns == [*df.columns, "before"]


def test_skew_join_matches_regular_join_and_distributes_hot_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(12_000).selectExpr(
        "if(id < 100, nullif(id, 7), 0) AS key", "id"
    )
    lookup_df = spark.range(50).selectExpr("id AS key", "-id AS value")
    joined_df = skew_join(skewed_df, lookup_df, "key", how="left")
    assert values(joined_df) == values(skewed_df.join(lookup_df, "key", "left"))
    assert max(values(joined_df.groupBy(spark_partition_id()).count(), "count")) < 4000
