"""An event log with a per-day inverted index, used to prune partitions in term searches.

The directory contains two plain Parquet tables. ``events`` is partitioned by load and day.
``terms`` stores, per load and day, the number of events containing each term. An indexed term is a
token: a maximal run of ASCII letters and digits in the statement or object name, lowercased.

If ``has_term`` or ``has_keyword`` matches a phrase in an event, every token of that phrase is among
the event's terms. The index can therefore prune partitions for any phrase, with or without
punctuation, with no false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    lit,
    size,
)

from trailwatch.functions.matching import has_term, words
from trailwatch.functions.times import utc_date
from trailwatch.sources.loads import (
    DAY_COLUMN,
    LoadDirectory,
    repartition_by_day,
    write_partitioned_by_day,
)
from trailwatch.sources.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from trailwatch.sources.store import NULL_PARTITION

INDEXED_COLUMNS = ("object_name", "statement")
_INDEX_SCHEMA = f"term string, {DAY_COLUMN} date, events bigint, load string"

# An AND of OR clauses: an event must contain at least one phrase from each inner list.
TermQuery = Sequence[Sequence[str]]


class IndexedLog:
    """An append-only event log with a term index. Rows are not deduplicated."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._events = LoadDirectory(spark, f"{path}/events")
        self._terms = LoadDirectory(spark, f"{path}/terms")

    def load(self, events: DataFrame, name: str) -> None:
        """Write the events, then index the written data. Earlier loads are not read.

        Each step is idempotent per load name, so a load can be retried or resumed after a failure.
        Until its index is written, searches scan all of the load's partitions.
        """
        if self._events.admits(name):
            partitioned_df = repartition_by_day(
                events.select(*EVENT_COLUMNS, utc_date().alias(DAY_COLUMN))
            )
            with self._events.adding(name) as staging_dir:
                write_partitioned_by_day(
                    partitioned_df,
                    staging_dir.path,
                    ["user_name", "event_time"],
                    ["user_name"],
                )
        if not self._terms.has(name):
            term_counts_df = count_terms(self._read([self._events.path_of(name)]))
            with self._terms.adding(name) as staging_dir:
                # Sort by term so that lookups can skip most Parquet pages of the index.
                term_counts_df.orderBy("term", DAY_COLUMN).write.parquet(
                    staging_dir.path
                )

    def index(self) -> DataFrame:
        """Return the ``events`` count per ``term`` and ``event_date``, summed over all loads."""
        return (
            self._entries()
            .groupBy("term", DAY_COLUMN)
            .agg(F.sum("events").alias("events"))
        )

    def read(self) -> DataFrame:
        """Read all events, including the ``event_date`` partition column."""
        return self._read([self._events.path_of(name) for name in self._load_names()])

    def look_up(self, *terms: str) -> DataFrame:
        """Return events whose statement or object name matches any term, using ``has_term``."""
        return self.read_for([[terms]]).filter(contains_any_term(terms))

    def read_for(self, queries: Sequence[TermQuery]) -> DataFrame:
        """Read the (load, day) partitions that may match any query, according to the index.

        Pruned partitions are never listed. Only the candidate partition names are collected to
        the driver.
        """
        tokenized_queries = [_tokenize_query(query) for query in queries]
        if not all(tokenized_queries):
            return self.read()
        phrases = (
            tokens
            for query in tokenized_queries
            for clause in query
            for tokens in clause
        )
        query_tokens = {token for tokens in phrases for token in tokens}
        unindexed_loads = set(self._load_names()) - set(self._terms.names())
        candidate_partitions = (
            self._entries()
            .filter(
                col("term").isin(sorted(query_tokens))
                & ~col("load").isin(sorted(unindexed_loads))
            )
            .groupBy(
                "load", coalesce(col(DAY_COLUMN).cast("string"), lit(NULL_PARTITION))
            )
            .agg(collect_set("term").alias("terms"))
            .filter(
                reduce(or_, map(_build_index_predicate, tokenized_queries), lit(False))
            )
            .drop("terms")
            .collect()
        )
        partition_paths = [
            f"{self._events.path_of(load)}/{DAY_COLUMN}={day}"
            for load, day in candidate_partitions
        ]
        return self._read(
            [*partition_paths, *map(self._events.path_of, unindexed_loads)]
        )

    def _load_names(self) -> list[str]:
        if not (names := self._events.names()):
            raise FileNotFoundError(
                f"no events have been loaded into {self._events.folder.path}"
            )
        return names

    def _entries(self) -> DataFrame:
        paths = [self._terms.path_of(name) for name in self._terms.names()]
        return self._scan(self._terms, _INDEX_SCHEMA, paths)

    def _read(self, paths: list[str]) -> DataFrame:
        schema = f"{EVENT_SCHEMA}, load string, {DAY_COLUMN} date"
        return self._scan(self._events, schema, paths).drop("load")

    def _scan(self, table: LoadDirectory, schema: str, paths: list[str]) -> DataFrame:
        read_options = {"basePath": table.folder.path} if paths else {}
        return self._spark.read.schema(schema).options(**read_options).parquet(*paths)


def count_terms(events: DataFrame) -> DataFrame:
    """Count the ``events`` per ``term`` and ``event_date``. Each event counts once per term."""
    term = explode(words(concat_ws(" ", *INDEXED_COLUMNS))).alias("term")
    return (
        events.select(term, DAY_COLUMN)
        .filter(col("term") != "")
        .groupBy("term", DAY_COLUMN)
        .agg(count("*").alias("events"))
    )


def contains_any_term(terms: Sequence[str]) -> Column:
    """Return a predicate that is true when any indexed column contains any of the terms."""
    return reduce(or_, (has_term(column, terms) for column in INDEXED_COLUMNS))


def _tokenize_query(demand: TermQuery) -> list[list[list[str]]]:
    """Tokenize each phrase of the query.

    A non-empty phrase with no tokens could match any event, so its whole clause is dropped.
    """
    clauses = (
        [_tokenize(phrase) for phrase in phrases if phrase] for phrases in demand
    )
    return [clause for clause in clauses if all(clause)]


def _tokenize(phrase: str) -> list[str]:
    return [token.lower() for token in re.findall("[A-Za-z0-9]+", phrase)]


def _build_index_predicate(demand: list[list[list[str]]]) -> Column:
    def has_all_tokens(tokens: list[str]) -> Column:
        return size(array_except(lit(tokens), "terms")) == 0

    return reduce(
        and_,
        (reduce(or_, map(has_all_tokens, clause), lit(False)) for clause in demand),
    )
