"""Tests for source mixing: per-source targets, upsampling and curriculum order."""

from __future__ import annotations

import re
from collections import Counter
from itertools import accumulate

import pytest

from tests.llm.corpus import make_document, write_data_dir, create_docs_df
from tests.results import plan_of, rows, values
from trailwatch.llm import mixing, queries
from trailwatch.llm.mixing import Schedule

CONSTANT_SCHEDULE = Schedule.ramp(1, 1)


def reference_budget_allocation(budget: float, weights: dict, limits: dict) -> dict:
    shares = {
        name: budget * weight / sum(weights.values())
        for name, weight in weights.items()
    }
    capped = {name: limits[name] for name in weights if shares[name] > limits[name]}
    uncapped = {name: weight for name, weight in weights.items() if name not in capped}
    return (
        capped
        | reference_budget_allocation(budget - sum(capped.values()), uncapped, limits)
        if capped
        else shares
    )


def test_sampled_size_is_close_to_target_per_source(
    spark, tmp_path, mixed_bag, many_partitions
):
    docs = [
        *mixed_bag,
        make_document(900, None, source="Empty"),
        make_document(901, "x y", source="é"),
    ]
    sizes = {
        doc["doc_id"]: len(re.findall(r"[^ \t-\r]+", doc["text"] or "")) for doc in docs
    }
    sources = [*sorted({doc["source"] for doc in docs} - {None}), None]
    totals = {
        source: sum(sizes[d["doc_id"]] for d in docs if d["source"] == source)
        for source in sources
    }
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = reference_budget_allocation(
        1.5 * sum(sizes.values()), weights, {s: 2 * totals[s] for s in sources}
    )

    plan = rows(
        queries.source_mix(spark, write_data_dir(tmp_path, docs)).orderBy("doc_id")
    )
    assert {row["doc_id"]: row["size"] for row in plan} == sizes
    for source in sources:
        source_rows = [row for row in plan if row["source"] == source]
        error = abs(sum(row["taken"] for row in source_rows) - targets[source])
        assert error <= max(row["size"] for row in source_rows) / 2
        for row in source_rows:
            assert row["source_size"] == totals[source]
            assert row["target"] == pytest.approx(targets[source])
            assert (
                row["taken"] == row["size"] * len(row["positions"]) <= 2 * row["size"]
            )
    samples = [
        (*sample, row["size"])
        for row in plan
        for sample in zip(row["positions"], row["offsets"])
    ]
    _, offsets, lengths = zip(*sorted(samples))
    assert [*offsets, sum(row["taken"] for row in plan)] == [0, *accumulate(lengths)]
    rerun_df = mixing.plan_mix(create_docs_df(spark, docs[::-1]), **queries.MIX_OPTIONS)
    assert values(rerun_df, "doc_id", "positions") == [
        (r["doc_id"], r["positions"]) for r in plan
    ]


def test_positions_follow_inverse_cdf_of_schedule(spark, many_partitions, out):
    late_schedule = Schedule(((0, 0), (0.5, 0), (0.5, 2), (1, 2)))
    schedules = {
        "up": Schedule.ramp(0, 2),
        "down": Schedule.ramp(2, 0),
        "late": late_schedule,
    }
    sources = [*schedules, "unscheduled"]
    docs = [make_document(n, "a b", source=sources[n % 4]) for n in range(200)]
    mixed_df = mixing.mix_sources(create_docs_df(spark, docs), schedules, budget=0.75)
    mixed_rows = rows(mixed_df)
    positions = [row["position"] for row in mixed_rows]
    assert positions == sorted(positions)

    quantiles = [(n + 0.5) / 50 for n in range(50)]
    expected = {
        "up": [q**0.5 for q in quantiles],
        "down": [1 - (1 - q) ** 0.5 for q in quantiles],
        "late": [0.5 + q / 2 for q in quantiles],
        "unscheduled": [],
    }
    for source, expected_positions in expected.items():
        source_positions = [
            row["position"] for row in mixed_rows if row["source"] == source
        ]
        assert source_positions == pytest.approx(expected_positions)

    mixed_df.write.parquet(out)
    for df in (mixed_df, spark.read.parquet(out)):
        numbered_rows = rows(mixing.with_row_numbers(df, "step").orderBy("step"))
        assert numbered_rows == [
            row | {"step": step} for step, row in enumerate(mixed_rows)
        ]


def test_edge_case_rows_are_upsampled_at_the_same_rate(spark):
    docs = [make_document(1, "twin")] * 3 + [
        make_document(1, "other"),
        make_document(None, "no id", source=None),
    ]
    docs += [make_document(2, None), make_document(3, "")]
    docs_df = create_docs_df(
        spark, docs, clashing=["size", "key", "rank", "position", "name"]
    )
    mixed_df = mixing.mix_sources(
        docs_df, {"web": CONSTANT_SCHEDULE, None: CONSTANT_SCHEDULE}, budget=5
    )
    assert Counter(values(mixed_df, "text")) == {"twin": 6, "other": 2, "no id": 2}
    assert set(values(mixed_df, "size", "key", "rank", "name")) == {("extra",) * 4}


def test_text_column_is_shuffled_only_for_join_and_sort(spark, test_data, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = queries.read_table(spark, str(test_data / "sf0.001"), "documents")
    plan = plan_of(mixing.mix_sources(docs_df, **queries.MIX_OPTIONS))
    assert len(re.findall(r"\) Exchange\nInput .*\btext#", plan)) == 2


@pytest.mark.parametrize(
    "knots", [(), ((0, 1),), ((0, 1), (2, 1), (1, 1)), ((0, -1), (1, 1))]
)
def test_schedule_rejects_invalid_range_or_negative_weight(knots):
    with pytest.raises(ValueError):
        Schedule(knots)


def test_plan_mix_starts_no_python_workers(spark):
    docs_df = spark.range(4).selectExpr(
        "id AS doc_id", "'a b' AS text", "string(id % 2) AS source"
    )
    plan_df = mixing.plan_mix(docs_df, mixing.assign_round_robin([Schedule.ramp(1, 1)]))
    assert values(plan_df, "taken") == [2] * 4
    assert "Python" not in plan_of(plan_df) and "ExistingRDD" not in plan_of(plan_df)
