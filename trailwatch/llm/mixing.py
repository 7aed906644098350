"""Mix data sources using sampling weights that vary over the course of training.

The integral of a source's schedule determines its share of the budget. Its documents are shuffled
by hash and concatenated, once per pass, so each has a known offset in the source's word stream.
Inverting the schedule's cumulative distribution maps that offset to a training time, and a single
range-partitioned sort on that time interleaves the sources.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sort_array,
    sqrt,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from trailwatch.llm.tables import WORD_PATTERN, unique_column_name, with_prefix_sums
from trailwatch.operators.grouping import top_n_per_group
from trailwatch.operators.joins import lookup_join
from trailwatch.sources.scratch import materialize

MAX_SOURCES = 100_000
_PHASES_TYPE = pa.list_(
    pa.struct(dict.fromkeys(("met", "time", "rate", "slope"), pa.float64()))
)
_SOURCE_TYPE = pa.struct(
    {
        "name": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "phases": _PHASES_TYPE,
    }
)

Source = str | None


@dataclass(frozen=True)
class Schedule:
    """A piecewise linear weight defined by ``(time, weight)`` knots, with time from 0 to 1.

    Two knots at the same time define a step change.
    """

    knots: tuple[tuple[float, float], ...]

    def __post_init__(self) -> None:
        times = [time for time, _ in self.knots]
        if times[:1] != [0] or times[-1] != 1 or times != sorted(times):
            raise ValueError("the times of a schedule must rise from 0 to 1")
        if any(weight < 0 for _, weight in self.knots):
            raise ValueError("a weight cannot be negative")

    @classmethod
    def ramp(cls, start_weight: float, end_weight: float) -> Schedule:
        """Create a schedule whose weight changes linearly from the start to the end of training."""
        return cls(((0, start_weight), (1, end_weight)))

    def integral(self) -> float:
        """Return the area under the schedule, which equals its mean weight."""
        return sum(
            (t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in pairwise(self.knots)
        )

    def phases(self) -> list[tuple[float, float, float, float]]:
        """Return (preceding share, start time, initial rate, slope) for each nonzero segment."""
        total = self.integral()
        cumulative_area = 0.0
        phases = []
        for (t0, w0), (t1, w1) in pairwise(self.knots):
            if area := (t1 - t0) * (w0 + w1) / 2:
                phases.append(
                    (
                        cumulative_area / total,
                        float(t0),
                        w0 / total,
                        (w1 - w0) / (t1 - t0) / total,
                    )
                )
                cumulative_area += area
        return phases


Schedules = (
    Mapping[Source, Schedule] | Callable[[list[Source]], Mapping[Source, Schedule]]
)
_ZERO_SCHEDULE = Schedule.ramp(0, 0)


def assign_round_robin(schedules: Sequence[Schedule]) -> Schedules:
    """Assign schedules round-robin to the sources, sorted by code point with null last."""

    def assign(sources: list[Source]) -> dict[Source, Schedule]:
        sorted_sources = sorted(sources, key=lambda name: (name is None, name or ""))
        return dict(zip(sorted_sources, cycle(schedules)))

    return assign


def allocate_budget(
    budget: float, weights: Mapping[Source, float], limits: Mapping[Source, float]
) -> dict[Source, float]:
    """Allocate a budget by weight, redistributing any excess over a source's limit to the rest."""
    targets = dict.fromkeys(weights, 0.0)
    remaining_budget = Fraction(budget)
    remaining_weight = sum(map(Fraction, weights.values()))
    active_sources = (source for source, weight in weights.items() if weight > 0)
    for source in sorted(
        active_sources, key=lambda source: limits[source] / weights[source]
    ):
        weight = Fraction(weights[source])
        target = min(
            Fraction(limits[source]), remaining_budget * weight / remaining_weight
        )
        targets[source] = float(target)
        remaining_budget = remaining_budget - target
        remaining_weight = remaining_weight - weight
    return targets


def plan_mix(
    docs: DataFrame,
    schedules: Schedules,
    *,
    budget: float = 1.0,
    max_passes: float = 2.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and when each document is sampled, returning one row per row of ``docs``.

    The total budget is ``budget`` times the corpus size, and each source is capped at
    ``max_passes`` times its own size. ``size`` defaults to the word count. Documents are never
    split, so a source can miss its target by at most half a document.

    Returns ``doc_id``, ``source``, ``lot`` (the hash that orders documents within a source),
    ``size``, ``source_size``, ``target``, ``taken`` (size times the number of samples) and
    ``positions`` (the training time of each sample, from 0 to 1). Null is treated as a regular
    source. Documents with a zero or null size and sources without a schedule are never sampled.
    Duplicate rows are separate documents, and empty input yields no rows. Raises ``ValueError`` if
    there are more than ``MAX_SOURCES`` sources.
    """
    size = regexp_count("text", lit(WORD_PATTERN)) if size is None else size
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            col("source").cast("string").alias("source"),
            _sampling_hash(seed).alias("lot"),
            coalesce(size.cast("long"), lit(0)).alias("size"),
        )
    )
    sources = _build_source_table(doc_sizes, schedules, budget, max_passes)
    doc_offsets = with_prefix_sums(
        doc_sizes, ["lot", "doc_id"], {"before": col("size")}, by="source"
    )

    midpoint = col("before") + col("size") / 2
    source_size = col("source_size")
    num_samples = when(
        col("size") > 0, ceil((col("target") - midpoint) / source_size)
    ).otherwise(0)
    positions = transform(
        array_repeat(midpoint, num_samples.cast("int")),
        lambda offset, pass_idx: _invert_cumulative_demand(
            (offset + pass_idx * source_size) / col("target")
        ),
    )
    return doc_offsets.join(
        broadcast(sources), col("source").eqNullSafe(col("name"))
    ).select(
        *("doc_id", "source", "lot", "size", "source_size", "target"),
        (num_samples * col("size")).alias("taken"),
        positions.alias("positions"),
    )


def mix_sources(
    docs: DataFrame, schedules: Schedules, *, seed: int = 0, **options
) -> DataFrame:
    """Return the training sequence: each row of ``docs`` once per sample, sorted by ``position``.

    See ``plan_mix`` for options and edge cases. Adds or replaces the ``position`` column.
    """
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "rank")

    # A string key has the same type on both sides, so the join reuses the ranking's shuffle.
    def build_join_key(sampling_hash: Column) -> Column:
        return concat_ws(":", "doc_id", sampling_hash).alias(key_col)

    plan = plan_mix(docs, schedules, seed=seed, **options)
    positions = plan.select(
        build_join_key(col("lot")), explode("positions").alias("position")
    )
    # Duplicate rows share a key, so keep one per key and join it to all of their positions.
    keyed_docs = docs.drop("position").select("*", build_join_key(_sampling_hash(seed)))
    return (
        top_n_per_group(keyed_docs, [key_col], ["doc_id"], 1, rank_as=rank_col)
        .join(positions, key_col)
        .orderBy("position", "doc_id", key_col)
        .drop(key_col, rank_col)
    )


def with_stream_offsets(plan: DataFrame) -> DataFrame:
    """Compute training stream offsets by range-sorting a plan's samples, without reading the text.

    Adds ``offsets`` to each row of ``plan_mix``: the start of each of its samples in the stream, in
    the same unit as ``size``. ``taken`` is recomputed as the document's total size in that stream.
    """
    plan_with_ids = materialize(plan.withColumn("row", monotonically_increasing_id()))
    samples = plan_with_ids.select(
        "row", "doc_id", "lot", "size", explode("positions").alias("position")
    )
    stream = with_prefix_sums(
        samples, ["position", "doc_id", "lot", "row"], {"offset": col("size")}
    )
    offsets_by_row = stream.groupBy("row").agg(
        F.sum("size").alias("in_stream"),
        sort_array(collect_list("offset")).alias("offsets"),
    )
    output_columns = {
        "taken": zeroifnull("in_stream"),
        "offsets": coalesce("offsets", array()),
    }
    return (
        plan_with_ids.join(offsets_by_row, "row", "left")
        .withColumns(output_columns)
        .drop("row", "in_stream")
    )


def with_row_numbers(df: DataFrame, output_col: str) -> DataFrame:
    """Add or replace a column of 0-based row numbers, without shuffling the rows.

    Scans do not preserve file order, so a direct Parquet scan is numbered by file and then by row
    index within the file. Any other DataFrame is first materialized in its current order.
    """
    plan = df._jdf.queryExecution().analyzed()
    is_parquet = {path.rpartition(".")[2] for path in df.inputFiles()} == {"parquet"}
    parquet_df = df if is_parquet and plan.children().isEmpty() else materialize(df)
    file_col = unique_column_name(df, "file")
    offset_col = unique_column_name(df, "base")
    metadata = parquet_df.metadataColumn("_metadata")
    indexed = parquet_df.withColumns(
        {file_col: metadata["file_path"], output_col: metadata["row_index"]}
    )
    # One row per file. Part numbers can grow in digit count, so sort by path length first.
    file_counts = (
        indexed.groupBy(file_col).count().withColumn("digits", length(file_col))
    )
    offsets = with_prefix_sums(
        file_counts, ["digits", file_col], {offset_col: col("count")}
    ).select(file_col, offset_col)
    numbered = lookup_join(indexed, materialize(offsets), [file_col], "inner", salts=1)
    return numbered.withColumn(output_col, col(offset_col) + col(output_col)).drop(
        file_col, offset_col
    )


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "source", "text")


def _build_source_table(
    doc_sizes: DataFrame, schedules: Schedules, budget: float, max_passes: float
) -> DataFrame:
    sizes = dict(doc_sizes.groupBy("source").agg(F.sum("size")).take(MAX_SOURCES + 1))
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"a mix can have at most {MAX_SOURCES} sources")
    configured_schedules = schedules(list(sizes)) if callable(schedules) else schedules
    source_schedules = {
        source: configured_schedules.get(source, _ZERO_SCHEDULE) for source in sizes
    }
    targets = allocate_budget(
        budget * sum(sizes.values()),
        {source: schedule.integral() for source, schedule in source_schedules.items()},
        {source: max_passes * size for source, size in sizes.items()},
    )
    rows = [
        (source, sizes[source], targets[source], source_schedules[source].phases())
        for source in sizes
    ]
    # Use Arrow: a list of rows would start a second Python worker pool that stays on every executor.
    return doc_sizes.sparkSession.createDataFrame(
        pa.Table.from_struct_array(pa.array(rows, _SOURCE_TYPE))
    )


def _invert_cumulative_demand(share: Column) -> Column:
    """Return the time at which the schedule's CDF reaches ``share``, by solving a quadratic."""
    phase = try_element_at(
        F.filter("phases", lambda phase: phase["met"] <= share), lit(-1)
    )
    remaining_share = share - phase["met"]
    start_rate = phase["rate"]
    rate_at_share = sqrt(
        greatest(
            start_rate * start_rate + 2 * phase["slope"] * remaining_share, lit(0.0)
        )
    )
    return phase["time"] + coalesce(
        try_divide(2 * remaining_share, start_rate + rate_at_share), lit(0.0)
    )
