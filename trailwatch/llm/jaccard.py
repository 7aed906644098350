"""An exact similarity self-join of documents on the Jaccard similarity of their word n-grams.

The shingle sets are partitioned vertically (Rong, Lin, Silva, Wang, Lu and Du, "Fast and Scalable
Distributed Set Similarity Joins for Big Data Analytics", 2017). The global n-gram ordering is split
into *fragments*, which splits every set into *segments*. The overlap of two sets is computed per
fragment and then summed per pair. Three lossless filters prune the candidate pairs:

1. Deduplication: documents with identical sets form one equivalence *class*, so exact duplicates
   are never compared.
2. Unique-shingle filter: a set is dropped if its first fragment alone has too many n-grams that
   occur in no other set.
3. Prefix and positional filter: similar sets must share one of their rarest n-grams, at positions
   that still allow enough overlap (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near
   Duplicate Detection", 2008). Shared boilerplate alone therefore produces no candidate pairs.

Text is tokenized on ASCII whitespace, and only A to Z are lowercased. Texts are never truncated. A
text with fewer than n words yields a single n-gram. A null or blank text yields the empty set,
which matches nothing. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from trailwatch.llm.shingle_sets import with_segments
from trailwatch.llm.tables import skew_join
from trailwatch.operators.graphs import connected_components
from trailwatch.operators.joins import lookup_join
from trailwatch.sources.scratch import materialize


@dataclass(frozen=True)
class JaccardConfig:
    """Parameters of the similarity join.

    Two sets of ``shingle_words``-grams are linked if their overlap is at least ``percent`` percent
    of their union. The number of ``fragments`` affects performance but not the result.
    """

    shingle_words: int = 5
    percent: int = 80
    fragments: int = 4

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.fragments < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"out of range: {self}")

    def is_enough(self, overlap: Column, union: Column) -> Column:
        """Return whether ``overlap / union`` meets the similarity threshold (inclusive)."""
        return 100 * overlap >= self.percent * union


@dataclass(frozen=True)
class JaccardLinks:
    """The output of ``jaccard_join``.

    ``documents`` has one row per input row: ``doc_id``, ``n_shingles``, ``class_id`` and
    ``n_links``, the number of other rows it matches, including exact duplicates. ``links`` has one
    row per similar pair of classes: ``left_id``, ``right_id``, and the sizes of their ``overlap``
    and ``union``. Class ids are only meaningful within a single result.
    """

    documents: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame, similarity: JaccardConfig = JaccardConfig()
) -> JaccardLinks:
    """Find all similar pairs of distinct shingle sets, and count each document's links.

    Every input row is preserved, including duplicates and rows with a null id; empty input gives
    empty output. A group of m distinct near-duplicates can produce m * m / 2 links, so use
    ``jaccard_components`` if only the groups are needed.
    """
    tables = _JoinTables(docs, similarity)
    prefixes = tables.prefixes.withColumn("group", col("class_id"))
    links = tables.links_among(tables.candidates(prefixes, prefixes))

    class_counts = tables.classes.select("class_id", "copies")
    edges = links.select(
        col("left_id").alias("class_id"), col("right_id").alias("partner")
    )
    symmetric_edges = edges.union(edges.select("partner", "class_id"))
    neighbor_counts = (
        skew_join(symmetric_edges, class_counts, "class_id")
        .groupBy(col("partner").alias("class_id"))
        .agg(F.sum("copies").alias("others"))
    )
    n_links = col("copies") - 1 + zeroifnull("others")
    classes = tables.classes.join(neighbor_counts, "class_id", "left").select(
        "digest",
        "class_id",
        when(col("size") > 0, n_links).otherwise(0).alias("n_links"),
    )
    return JaccardLinks(tables.documents(classes), links)


def jaccard_components(
    docs: DataFrame, similarity: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Label each row with ``n_shingles`` and ``component_id``, its component's minimum ``doc_id``.

    Every input row is preserved, including duplicates; empty input gives empty output. Rows with a
    null id are linked normally, and ``component_id`` is null only if all ids in the component are.

    The result equals the connected components of ``jaccard_join``, but sets already known to be
    connected are not compared. The first pass compares each set only with the representative (most
    typical set) of each of its prefix n-grams, which connects near-duplicates through their
    original in linear time. In the second pass, only sets that are still disconnected from a
    representative are compared with the other sets sharing that n-gram.
    """
    tables = _JoinTables(docs, similarity)
    representative = F.min(
        struct((-col("rest") / col("size")).alias("rarity"), *_ENTRY_COLUMNS)
    )
    representatives = materialize(
        tables.prefixes.groupBy("shingle")
        .agg(count("*").alias("holders"), representative.alias("head"))
        .filter(col("holders") > 1)
    )
    entries = materialize(
        skew_join(
            tables.prefixes,
            representatives.drop("holders"),
            "shingle",
            representatives.drop("head"),
        )
    )
    candidate_entries = entries.filter(
        _passes_positional_filter(col("head"), similarity)
    )
    initial_links = tables.links_among(
        _candidate_pairs(candidate_entries, col("head.class_id"))
    )
    groups = connected_components(
        initial_links.selectExpr("right_id AS node", "left_id AS parent")
    )

    unresolved = _cross_group_entries(entries, groups)
    remaining_links = tables.links_among(
        tables.candidates(unresolved.filter("is_apart"), unresolved)
    )
    if not remaining_links.isEmpty():
        groups = connected_components(
            groups.union(remaining_links.select("right_id", "left_id"))
        )

    classes = materialize(_with_group(tables.classes.filter(col("size") > 0), groups))
    component_ids = classes.groupBy("group").agg(
        F.min("first_doc_id").alias("component_id")
    )
    labelled = tables.documents(
        skew_join(classes, component_ids, "group").select("digest", "component_id")
    )
    return labelled.withColumn("component_id", coalesce("component_id", "doc_id"))


# A prefix index entry: a set keyed by one of its rarest n-grams. ``rest`` is the suffix length,
# counting that n-gram and all of the set's more frequent ones.
_ENTRY_COLUMNS = ("class_id", "size", "rest")
_TILE = 250


class _JoinTables:
    """The materialized tables of one join: ``rows``, ``classes``, ``segments`` and ``prefixes``."""

    def __init__(self, docs: DataFrame, similarity: JaccardConfig) -> None:
        self._similarity = similarity
        segment_args = similarity.shingle_words, similarity.fragments
        doc_key = struct("doc_id", xxhash64("text").alias("text_hash")).alias("origin")
        texts = docs.select(doc_key, "text")
        first_segments = with_segments(texts, *segment_args, wanted=1)
        self.rows = materialize(
            first_segments.withColumn("row", monotonically_increasing_id())
        )
        self.classes = materialize(
            self.rows.groupBy("digest", "size").agg(
                F.min("row").alias("class_id"),
                min_by("origin", "row").alias("origin"),
                F.min("origin.doc_id").alias("first_doc_id"),
                count("*").alias("copies"),
            )
        )
        # Rereading these texts is cheaper than materializing every segment of every set.
        class_texts = lookup_join(
            texts, self._linkable(), ["origin"], "inner"
        ).dropDuplicates(["class_id"])
        self.segments = materialize(
            with_segments(
                class_texts, *segment_args, wanted=similarity.fragments
            ).select(
                "class_id",
                "size",
                posexplode_outer("segments").alias("fragment", "segment"),
            )
        )
        self.prefixes = materialize(self._rarest_shingles())

    def documents(self, per_class: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_shingles``, joined to ``per_class`` on ``digest``."""
        rows = self.rows.select(
            "origin.doc_id", col("size").alias("n_shingles"), "digest", "row"
        )
        class_counts = self.classes.select("digest", "copies")
        return skew_join(rows, per_class, "digest", class_counts, "left").drop(
            "digest", "row"
        )

    def candidates(self, probes: DataFrame, entries: DataFrame) -> DataFrame:
        """Pair probes with entries from a different ``group`` that pass the positional filter.

        The filter depends only on ``size`` and ``rest``, so it is evaluated once per bucket of
        entries that share those values, and a bucket that fails is never expanded into pairs.
        Buckets that pass are split into tiles for the join.
        """
        bucket_key = struct("shingle", "size", "rest").alias("cell")
        bucketed = entries.select(
            bucket_key, struct("class_id", "group").alias("other")
        )
        bucket_counts = materialize(bucketed.groupBy("cell").count())
        n_tiles = ceil(col("count") / _TILE)
        tile_key = struct("cell", "part").alias("tile")
        tiled_probes = materialize(
            skew_join(probes, bucket_counts.select("cell.shingle", "*"), "shingle")
            .filter(_passes_positional_filter(col("cell"), self._similarity))
            .withColumn("part", explode(sequence(lit(0), n_tiles - 1)))
            .select(tile_key, "class_id", "group")
        )
        tiled_entries = skew_join(bucketed, bucket_counts, "cell", bucket_counts)
        tiled_entries = tiled_entries.withColumn(
            "part", pmod(xxhash64("other"), n_tiles)
        ).select(tile_key, "other")
        joined = skew_join(tiled_probes, tiled_entries, "tile")
        return _candidate_pairs(
            joined.filter(col("group") != col("other.group")), col("other.class_id")
        )

    def links_among(self, pairs: DataFrame) -> DataFrame:
        """Sum each pair's per-fragment overlaps and keep the pairs that meet the threshold."""
        left_segments = self.segments.withColumnRenamed("class_id", "left_id")
        right_segments = self.segments.selectExpr(
            "class_id AS right_id",
            "fragment",
            "segment AS other_segment",
            "size AS other_size",
        )
        join_key = struct("left_id", "fragment")
        fragment_id = explode(sequence(lit(0), lit(self._similarity.fragments - 1)))
        key_counts = (
            pairs.groupBy("left_id").count().withColumn("fragment", fragment_id)
        )
        partial_overlaps = skew_join(
            skew_join(pairs, right_segments, "right_id").withColumn("place", join_key),
            left_segments.select(join_key.alias("place"), "segment", "size"),
            "place",
            key_counts.select(join_key, "count"),
        ).withColumn("shared", F.size(array_intersect("segment", "other_segment")))
        overlap = F.sum("shared")
        total_size = F.max(col("size") + col("other_size"))
        return materialize(
            partial_overlaps.groupBy("left_id", "right_id")
            .agg(overlap.alias("overlap"), (total_size - overlap).alias("union"))
            .filter(self._similarity.is_enough(col("overlap"), col("union")))
        )

    def _linkable(self) -> DataFrame:
        """Return the ``class_id`` and ``origin`` of sets that pass the unique-shingle filter."""
        set_hash = xxhash64("digest").alias("owner")
        unique_shingle_counts = (
            self.rows.select("row", set_hash, "segments")
            .select("row", "owner", explode(col("segments")[0]).alias("shingle"))
            .groupBy("shingle")
            .agg(
                F.min("row").alias("class_id"),
                (F.min("owner") == F.max("owner")).alias("is_own"),
            )
            .filter("is_own")
            .groupBy("class_id")
            .count()
        )
        size = col("size")
        return materialize(
            self.classes.join(unique_shingle_counts, "class_id", "left")
            .filter(
                (size > 0)
                & self._similarity.is_enough(size - zeroifnull("count"), size)
            )
            .select("class_id", "origin")
        )

    def _rarest_shingles(self) -> DataFrame:
        """Build the prefix index.

        Each set gets one entry per ``shingle`` that could be the rarest it shares with a match.
        """
        postings = self.segments.select(
            "class_id", "size", explode("segment").alias("shingle")
        )
        shared_counts = materialize(
            postings.groupBy("shingle").count().filter(col("count") > 1)
        )
        by_frequency_desc = sort_array(
            collect_list(struct("count", "shingle")), asc=False
        )
        return (
            skew_join(postings, shared_counts, "shingle", shared_counts)
            .repartition("class_id")
            .groupBy("class_id", "size")
            .agg(by_frequency_desc["shingle"].alias("shingles"))
            .select(
                "class_id", "size", posexplode("shingles").alias("commoner", "shingle")
            )
            .selectExpr("shingle", "class_id", "size", "commoner + 1L AS rest")
            .filter(self._similarity.is_enough(col("rest"), col("size")))
        )


def _passes_positional_filter(other: Column, similarity: JaccardConfig) -> Column:
    """Return whether two sets can match, assuming this n-gram is the rarest one they share."""
    max_overlap = least("rest", other["rest"])
    return similarity.is_enough(max_overlap, col("size") + other["size"] - max_overlap)


def _candidate_pairs(entries: DataFrame, other_id: Column) -> DataFrame:
    ordered_ids = least("class_id", other_id), greatest("class_id", other_id)
    pairs = (
        entries.filter(col("class_id") != other_id)
        .select(*ordered_ids)
        .toDF("left_id", "right_id")
    )
    return materialize(pairs.distinct())


def _with_group(df: DataFrame, groups: DataFrame) -> DataFrame:
    joined = lookup_join(df, groups.toDF("class_id", "group"), ["class_id"], salts=1)
    return joined.withColumn("group", coalesce("group", "class_id"))


def _cross_group_entries(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the entries whose n-gram spans multiple groups.

    ``is_apart`` flags entries in a different group from their n-gram's representative (``head``).
    """
    grouped = materialize(_with_group(entries, groups))
    representative_group = when(col("class_id") == col("head.class_id"), col("group"))
    cross_group_shingles = materialize(
        grouped.groupBy("shingle")
        .agg(
            count("*").alias("holders"),
            F.max(representative_group).alias("head_group"),
            (F.min("group") != F.max("group")).alias("is_divided"),
        )
        .filter("is_divided")
    )
    key_counts = cross_group_shingles.select("shingle", "holders")
    is_disconnected = (col("group") != col("head_group")).alias("is_apart")
    unresolved = skew_join(
        grouped,
        cross_group_shingles.select("shingle", "head_group"),
        "shingle",
        key_counts,
    )
    return materialize(
        unresolved.select("shingle", *_ENTRY_COLUMNS, "group", is_disconnected)
    )
