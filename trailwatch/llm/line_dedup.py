"""Template-based line deduplication across documents, using only built-in Spark expressions.

Lines are parsed like log messages, with a fixed-depth tree (He, Zhu, Zheng and Lyu, "Drain: An
Online Log Parsing Approach with Fixed Depth Tree", 2017):

1. Tokens containing a digit are masked as variables. The masked token sequence is the line's
   *shape*.
2. Shapes are grouped into *leaves* by token count and leading tokens.
3. Within a leaf, shapes are clustered in descending order of frequency. Each joins the first
   cluster whose *leader* it matches in enough of the remaining positions, or else starts a new
   cluster. Masking the positions where any member differs from the leader gives the *template*.

Drain sequentially compares each line with every template in its leaf. This implementation never
collects a leaf, and instead runs a similarity join with prefix filtering. The blocking key is a
positional token n-gram, or *cell*. Two similar shapes must share one of their rarest cells, so
comparing only those pairs misses no matches. Shapes, leaves and cells are 64-bit hashes, and only
shapes in leaves with enough lines and multiple shapes are exploded into rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_prepend,
    array_remove,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    log2,
    max_by,
    posexplode,
    regexp_extract_all,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from trailwatch.functions.vectors import index_range, bind_once
from trailwatch.llm.tables import WORD_PATTERN, skew_join, unique_column_name
from trailwatch.operators.grouping import filter_without_pushdown, union_all
from trailwatch.operators.joins import lookup_join
from trailwatch.sources.scratch import materialize

WILDCARD = "<*>"
# A line is a near-duplicate if one word changed, or at most _MAX_EDIT_RATIO of its bigrams are new.
_PAIRS_PER_EDIT = 2
_MAX_EDIT_RATIO = 0.1


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for clustering lines into templates and deciding which templates recur.

    ``similarity`` is the fraction of positions after the ``leading_tokens`` that must match.
    Short lines can match by chance, so they must appear in at least ``min_documents`` documents. A
    line with more than ``passage_words`` words is a *passage*, which also counts as recurring if
    just two distinct texts contain the same shape. Two passages that are only similar are both
    kept, so that neither loses unique content.
    """

    min_documents: int = 7
    leading_tokens: int = 2
    similarity: float = 0.6
    passage_words: int = 50

    def __post_init__(self) -> None:
        is_negative = self.leading_tokens < 0 or self.passage_words < 0
        if self.min_documents < 2 or is_negative or not 0 < self.similarity <= 1:
            raise ValueError(f"out of range: {self}")


@dataclass(frozen=True)
class RecurringLines:
    """Result of ``find_recurring_lines``. Both DataFrames are lazy views over materialized data.

    ``lines`` has one row per line matching a recurring template: ``document`` (``doc_id`` and a
    text hash), ``line_no`` (0-based), ``is_passage``, ``template_id``, ``first_doc_id`` and that
    document's ``first_text_hash``. ``templates`` has one row per recurring template:
    ``template_id``, ``template``, ``documents``, ``lines`` and ``first_doc_id``.
    """

    lines: DataFrame
    templates: DataFrame


def find_recurring_lines(
    docs: DataFrame, tree: TemplateTreeConfig = TemplateTreeConfig()
) -> RecurringLines:
    """Parse all lines into templates and return those that recur across enough documents.

    Documents are counted by distinct ``doc_id``, so duplicate rows and lines repeated within a
    document count once, and rows with a null id are not counted. Blank lines have no template.
    """
    texts = docs.select(_document_key().alias("document"), "text")
    tokens = col("tokens")
    leaf = xxhash64(size(tokens), F.slice(tokens, 1, tree.leading_tokens))
    all_lines = materialize(
        texts.select(
            "document", posexplode(split("text", "\n")).alias("line_no", "line")
        )
        .withColumn("tokens", _masked_tokens(col("line")))
        .select(
            "document",
            "line_no",
            leaf.alias("leaf"),
            (size(tokens) > tree.passage_words).alias("is_passage"),
            when(size(tokens) > 0, xxhash64(tokens)).alias("shape"),
        )
    )
    lines = all_lines.filter(isnotnull("shape"))
    shapes = materialize(
        lines.groupBy("leaf", "is_passage", "shape").agg(
            count("*").alias("lines"),
            F.min(struct("document", "line_no")).alias("example"),
        )
    )
    members = _assign_leaders(materialize(_candidate_shapes(texts, shapes, tree)), tree)

    leaders = members.select(col("leader").alias("shape"))
    min_count = when(col("is_passage"), 2).otherwise(tree.min_documents)
    frequent_shapes = shapes.filter(col("lines") >= min_count).select("shape")
    candidates = materialize(
        union_all([members.select("shape", "leader"), leaders, frequent_shapes])
        .groupBy("shape")
        .agg(coalesce(F.max("leader"), col("shape")).alias("leader"))
    )
    shape_counts = shapes.select("shape", "lines")
    candidate_lines = materialize(
        skew_join(lines.drop("leaf"), candidates, "shape", shape_counts)
    )
    recurring = _recurring_templates(candidate_lines, tree)
    cluster_templates = recurring.filter(isnull("shape")).drop("shape")
    templates_by_shape = union_all(
        [
            skew_join(candidates, cluster_templates, "leader"),
            recurring.filter(isnotnull("shape")),
        ]
    ).select("shape", "template_id", "first_doc_id", "first_text_hash")
    return RecurringLines(
        skew_join(
            candidate_lines.drop("leader"), templates_by_shape, "shape", shape_counts
        ).drop("shape"),
        _render_templates(texts, shapes, members, recurring),
    )


def drop_recurring_lines(
    docs: DataFrame,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
    *,
    keep_first: bool = True,
    keep_copies_equal: bool = False,
) -> DataFrame:
    """Remove lines that match a recurring template from ``text``, keeping every row.

    With ``keep_first``, a template's lines are kept in the document with the smallest id, so that
    heavily duplicated text is not lost entirely. Adds or replaces ``n_lines`` and ``dropped_lines``
    (0-based numbers of the removed lines). Text is split on line feeds; blank lines are kept, and
    retained lines are unchanged. Null text stays null and has zero lines, and text with all lines
    removed becomes empty. Duplicate rows get the same result, and empty input yields no rows.

    Removing a line from a duplicate but not from its original hides the duplication, so set
    ``keep_copies_equal`` when document deduplication runs afterwards. A template is then also kept
    in exact duplicates of its first document, unless there are enough of them to make it recur on
    their own, in which case they lose every line. In addition, when a passage is removed from a
    near-duplicate (over half of all word bigrams shared with the document that keeps the passage),
    the other lines they share are removed too, allowing for small edits. Its unique lines are kept.
    """
    lines_to_drop = find_recurring_lines(docs, tree).lines
    if keep_first:
        lines_to_drop = lines_to_drop.filter(
            ~col("document.doc_id").eqNullSafe(col("first_doc_id"))
        )
        if keep_copies_equal:
            lines_to_drop = materialize(_exclude_infrequent_copies(lines_to_drop, tree))
            residual_lines = materialize(_residual_duplicate_lines(docs, lines_to_drop))
            lines_to_drop = lines_to_drop.select(*residual_lines.columns).unionByName(
                residual_lines
            )
    return _remove_lines(docs, lines_to_drop)


def _recurring_templates(
    candidate_lines: DataFrame, tree: TemplateTreeConfig
) -> DataFrame:
    """Return the recurring templates. ``shape`` is null except for single-passage templates."""
    cluster_scope, shape = lit(None), col("shape")
    scopes = when(col("is_passage"), array(cluster_scope, shape)).otherwise(
        array(cluster_scope)
    )
    doc_with_id = when(isnotnull("document.doc_id"), col("document"))
    is_shared_passage = isnotnull(shape) & col("texts_differ") & (col("documents") > 1)
    templates = materialize(
        candidate_lines.select("leader", "document", explode(scopes).alias("shape"))
        .groupBy("leader", "shape")
        .agg(
            count_distinct("document.doc_id").alias("documents"),
            count("*").alias("lines"),
            F.min(doc_with_id)["doc_id"].alias("first_doc_id"),
            F.min(doc_with_id)["text_hash"].alias("first_text_hash"),
            (F.min(doc_with_id["text_hash"]) != F.max(doc_with_id["text_hash"])).alias(
                "texts_differ"
            ),
        )
        .filter(is_shared_passage | (col("documents") >= tree.min_documents))
    )
    cluster_templates = templates.filter(isnull(shape))
    covered_leaders = cluster_templates.select("leader", lit(True).alias("is_covered"))
    passages = skew_join(
        templates.filter(isnotnull(shape)), covered_leaders, "leader", how="left"
    )
    recurring = cluster_templates.unionByName(
        passages.filter(isnull("is_covered")).drop("is_covered")
    )
    return materialize(recurring.withColumn("template_id", coalesce(shape, "leader")))


def _remove_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    key_col = unique_column_name(docs, "document")
    lines_col = unique_column_name(docs, "lines")
    dropped_by_doc = lines_to_drop.groupBy(col("document").alias(key_col)).agg(
        sort_array(collect_set("line_no")).alias("dropped_lines")
    )
    # Avoid nested lambdas here: Spark cannot pass their result to a downstream Python UDF.
    dropped = col("dropped_lines")
    lines = col(lines_col)
    prev_dropped = array_prepend(dropped, -1)
    next_dropped = array_append(dropped, size(lines))
    kept_slices = zip_with(
        prev_dropped, next_dropped, lambda a, b: F.slice(lines, a + 2, b - a - 1)
    )
    cleaned = when(dropped.isNull(), col("text")).otherwise(
        array_join(flatten(kept_slices), "\n")
    )
    return (
        docs.drop("dropped_lines")
        .join(dropped_by_doc, _document_key() == col(key_col), "left")
        .withColumn(lines_col, split("text", "\n"))
        .withColumns(
            {
                "text": cleaned,
                "n_lines": coalesce(array_size(lines), lit(0)),
                "dropped_lines": coalesce(dropped, array()),
            }
        )
        .drop(key_col, lines_col)
    )


def _exclude_infrequent_copies(
    lines_to_drop: DataFrame, tree: TemplateTreeConfig
) -> DataFrame:
    """Exclude lines in exact duplicates of a template's first document, if too few to recur."""
    is_duplicate = col("document.text_hash") == col("first_text_hash")
    duplicate_lines = materialize(lines_to_drop.filter(is_duplicate))
    frequent_templates = materialize(
        duplicate_lines.groupBy("template_id")
        .agg(
            count_distinct("document.doc_id").alias("copies"), count("*").alias("lines")
        )
        .filter(col("copies") + 1 >= tree.min_documents)
        .drop("copies")
    )
    frequent_lines = skew_join(
        duplicate_lines,
        frequent_templates.select("template_id"),
        "template_id",
        frequent_templates,
    )
    return lines_to_drop.filter(~is_duplicate).unionByName(frequent_lines)


def _residual_duplicate_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    """Return the lines a near-duplicate shares with its original, allowing for small edits.

    The original is the document that keeps a passage dropped from the near-duplicate.
    """
    texts = docs.select(_document_key().alias("document"), "text")
    original_key = struct(
        col("first_doc_id").alias("doc_id"), col("first_text_hash").alias("text_hash")
    )
    key_pairs = materialize(
        lines_to_drop.filter(
            col("is_passage") & expr("document.text_hash != first_text_hash")
        )
        .select("document", original_key.alias("original"))
        .distinct()
    )
    pair_counts = materialize(key_pairs.groupBy("original").count())
    originals = lookup_join(
        texts.toDF("original", "whole"), pair_counts, ["original"], "left_semi", salts=1
    )
    candidates = lookup_join(texts, key_pairs, ["document"], "inner", salts=1)
    pairs = skew_join(
        candidates, originals.dropDuplicates(["original"]), "original", pair_counts
    )

    doc_bigrams = array_distinct(flatten("lines"))
    original_bigrams = col("known")
    shared_count = size(array_intersect(doc_bigrams, original_bigrams))
    near_duplicates = filter_without_pushdown(
        pairs.select(
            "document",
            _bigram_hashes("text").alias("lines"),
            array_distinct(flatten(_bigram_hashes("whole"))).alias("known"),
        ),
        3 * shared_count > size(doc_bigrams) + size(original_bigrams),
    )
    new_count = size(array_intersect("line", "new"))
    max_new_count = greatest(lit(_PAIRS_PER_EDIT), _MAX_EDIT_RATIO * size("line"))
    return (
        near_duplicates.select(
            "document",
            array_except(doc_bigrams, original_bigrams).alias("new"),
            "lines",
        )
        .select("document", "new", posexplode("lines").alias("line_no", "line"))
        .filter((new_count <= max_new_count) & (2 * new_count <= size("line")))
        .select("document", "line_no")
    )


def _bigram_hashes(text: str) -> Column:
    """Return the word bigram hashes of each line, padding both ends with an empty token."""

    def hash_bigrams(words: Column) -> Column:
        right_words = array_append(words, "")
        left_words = array_prepend(words, "")
        return when(
            size(words) > 0,
            zip_with(left_words, right_words, lambda a, b: xxhash64(a, b)),
        )

    def hash_line(line: Column) -> Column:
        return coalesce(
            bind_once(regexp_extract_all(line, lit(WORD_PATTERN), 0), hash_bigrams),
            array(),
        )

    return transform(split(text, "\n"), hash_line)


def _document_key() -> Column:
    return struct("doc_id", F.hash("text").alias("text_hash"))


def _masked_tokens(line: Column) -> Column:
    """Tokenize a line and mask tokens with digits. Mostly numeric lines are data and stay as is."""

    def mask(tokens: Column) -> Column:
        masked = transform(
            tokens, lambda t: when(t.rlike("[0-9]"), WILDCARD).otherwise(t)
        )
        numeric_count = size(F.filter(tokens, lambda token: token.rlike("[0-9]")))
        return when(3 * numeric_count <= 2 * size(tokens), masked).otherwise(tokens)

    # Most lines have no digits and no whitespace other than spaces, so use a much faster split.
    regex_tokens = bind_once(regexp_extract_all(line, lit(WORD_PATTERN), 0), mask)
    split_tokens = array_remove(split(line, " "), "")
    return when(line.rlike(r"[0-9\x09-\x0D]"), regex_tokens).otherwise(split_tokens)


def _examples_by_document(shapes: DataFrame) -> DataFrame:
    return shapes.groupBy("example.document").agg(
        collect_list(struct("*")).alias("wanted")
    )


def _example_tokens(texts_with_examples: DataFrame) -> DataFrame:
    """Return one row per shape in ``wanted``, with the ``tokens`` of its example line."""

    def attach_example_lines(lines: Column) -> Column:
        return transform(
            "wanted",
            lambda shape: shape.withField(
                "line", get(lines, shape["example"]["line_no"])
            ),
        )

    return (
        texts_with_examples.select(
            inline(bind_once(split("text", "\n"), attach_example_lines))
        )
        .dropDuplicates(["shape"])
        .withColumn("tokens", _masked_tokens(col("line")))
        .drop("example", "line")
    )


def _candidate_shapes(
    texts: DataFrame, shapes: DataFrame, tree: TemplateTreeConfig
) -> DataFrame:
    """Return shapes and their tokens for leaves where clustering could yield a recurring template."""
    leaves = materialize(
        shapes.groupBy("leaf")
        .agg(count("*").alias("shapes"), F.sum("lines").alias("lines"))
        .filter((col("shapes") > 1) & (col("lines") >= tree.min_documents))
    )
    candidates = skew_join(
        shapes, leaves.select("leaf"), "leaf", leaves.select("leaf", "shapes")
    )
    examples = _examples_by_document(candidates)
    return _example_tokens(lookup_join(texts, examples, ["document"], "inner", salts=1))


def _assign_leaders(shapes: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Return each clustered ``shape``, its ``leader`` and the differing positions (``variables``).

    A leader cannot be a member of another cluster. If a shape's best match has a match of its own,
    the shape is retried with already assigned shapes excluded. Each iteration assigns at least the
    highest-precedence shape that has a match.
    """
    pending = candidates = materialize(_rarest_cells(shapes, tree))
    members = []
    while True:
        matches = materialize(_best_matches(pending, candidates, shapes, tree))
        matched_shapes = matches.select(
            col("shape").alias("leader"), lit(True).alias("chained")
        )
        matches = materialize(skew_join(matches, matched_shapes, "leader", how="left"))
        assigned = matches.filter(isnull("chained"))
        chained = matches.filter("chained")
        members.append(assigned.drop("chained"))
        if chained.isEmpty():
            return union_all(members)
        pending = materialize(pending.join(chained, "shape", "left_semi"))
        reachable = skew_join(candidates, pending.select("cell").distinct(), "cell")
        candidates = materialize(reachable.join(assigned, "shape", "left_anti"))


def _min_matching_positions(tree: TemplateTreeConfig) -> Column:
    """Return how many non-leading positions of ``tokens`` a similar shape must match."""
    threshold = tree.similarity * (size("tokens") - tree.leading_tokens)
    return greatest(ceil(F.round(threshold, 6)), lit(1)).cast("int")


def _rarest_cells(shapes: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Return each shape's prefix-filtered blocking keys as ``cell``, ``shape`` and ``precedence``.

    A mismatched token changes one cell. Cells are as wide as possible while similar shapes still
    share at least one, since unrelated lines share an n-gram far less often than a single token. If
    two shapes share n cells, the rarest of them is not among either shape's n - 1 most frequent
    cells. Those are therefore dropped, along with cells that occur in only one shape.
    """
    # Rank by frequency, bucketed by powers of two, and break ties by hash.
    precedence = shiftleft(ceil(log2("lines")), 56) + shiftrightunsigned("shape", 8)
    num_compared = col("compared")
    width = col("width")
    num_cells = col("count")
    ngram = F.slice("tokens", tree.leading_tokens + 1 + col("place") * width, width)
    cells = (
        shapes.withColumn("compared", size("tokens") - tree.leading_tokens)
        .withColumn("may_differ", num_compared - _min_matching_positions(tree))
        .withColumn("width", (num_compared / (col("may_differ") + 1)).cast("int"))
        .withColumn("count", (num_compared / width).cast("int"))
        .withColumns(
            {"precedence": precedence, "needed": num_cells - col("may_differ")}
        )
        .withColumn("place", explode(index_range(num_cells)))
        .select(
            xxhash64("leaf", "place", ngram).alias("cell"),
            "shape",
            "precedence",
            "needed",
        )
    )
    shared_cells = materialize(cells.groupBy("cell").count().filter(col("count") > 1))
    cells_by_frequency = sort_array(collect_list(struct("count", "cell")), asc=False)
    rarest = F.slice("cells", col("needed"), size("cells"))
    return (
        skew_join(cells, shared_cells, "cell", shared_cells)
        .groupBy("shape", "precedence", "needed")
        .agg(cells_by_frequency["cell"].alias("cells"))
        .select(explode(rarest).alias("cell"), "shape", "precedence")
    )


def _best_matches(
    pending: DataFrame,
    candidates: DataFrame,
    shapes: DataFrame,
    tree: TemplateTreeConfig,
) -> DataFrame:
    """Return, as ``leader``, the top-ranked similar candidate that outranks each pending shape.

    ``pending`` and ``candidates`` both come from ``_rarest_cells``, and ``pending`` is a subset of
    ``candidates``. Each shape is first compared with the top candidate in each of its cells, then
    with the others there that outrank its best match so far. This avoids an all-pairs comparison
    of the many variants of one template.
    """
    candidates = candidates.select(
        "cell", col("shape").alias("leader"), col("precedence").alias("rank")
    )
    top_rank_aggs = max_by("leader", "rank").alias("leader"), F.max("rank").alias(
        "rank"
    )
    top_per_cell = materialize(
        candidates.groupBy("cell")
        .agg(*top_rank_aggs, count("*").alias("size"))
        .filter(col("size") > 1)
    )
    cell_sizes = top_per_cell.select("cell", "size")
    initial_pairs = skew_join(pending, top_per_cell, "cell", cell_sizes).filter(
        col("rank") > col("precedence")
    )
    matches = materialize(_similar_pairs(initial_pairs, shapes, tree))
    unresolved = materialize(
        initial_pairs.filter(col("size") > 2)
        .join(matches.groupBy("shape").agg(F.max("rank").alias("bar")), "shape", "left")
        .withColumn("bar", coalesce("bar", "precedence"))
        .filter(col("rank") > col("bar"))
        .select(
            "shape", struct("cell", "bar", col("rank").alias("head")).alias("search")
        )
    )
    if not unresolved.isEmpty():
        rank_ranges = (
            unresolved.select("search").distinct().select("search", "search.cell")
        )
        candidates_in_range = skew_join(
            candidates, rank_ranges, "cell", cell_sizes
        ).filter((col("rank") > col("search.bar")) & (col("rank") < col("search.head")))
        pairs = skew_join(unresolved, candidates_in_range, "search")
        matches = matches.unionByName(_similar_pairs(pairs, shapes, tree))
    best_match = max_by(struct("leader", "variables"), "rank")
    return (
        matches.groupBy("shape").agg(best_match.alias("best")).select("shape", "best.*")
    )


def _similar_pairs(
    pairs: DataFrame, shapes: DataFrame, tree: TemplateTreeConfig
) -> DataFrame:
    """Return the distinct pairs that meet the similarity threshold, with their ``variables``."""
    pairs = materialize(pairs.select("shape", "leader", "rank").distinct())
    tokens = shapes.select("shape", "tokens")
    pairs_with_tokens = lookup_join(tokens, pairs, ["shape"], "inner", salts=1)
    pair_counts = pairs.groupBy("leader").count()
    leaders = lookup_join(
        tokens.toDF("leader", "leader_tokens"), pair_counts, ["leader"], "left_semi", 1
    )
    mismatch_positions = array_compact(
        transform("tokens", lambda token, i: when(token != get("leader_tokens", i), i))
    )
    return (
        skew_join(pairs_with_tokens, leaders, "leader", pair_counts)
        .withColumn("variables", mismatch_positions)
        .filter(
            size("tokens") - tree.leading_tokens - size("variables")
            >= _min_matching_positions(tree)
        )
        .select("shape", "leader", "rank", "variables")
    )


def _render_templates(
    texts: DataFrame, shapes: DataFrame, members: DataFrame, recurring: DataFrame
) -> DataFrame:
    template_shapes = recurring.withColumns(
        {"is_general": isnull("shape"), "shape": col("template_id")}
    ).join(shapes.select("shape", "example"), "shape")
    variables = (
        members.select(
            col("leader").alias("shape"), explode("variables").alias("position")
        )
        .groupBy("shape")
        .agg(collect_set("position").alias("variables"))
    )
    masked_positions = when(col("is_general"), col("variables"))
    template_tokens = transform(
        "tokens",
        lambda token, i: when(array_contains(masked_positions, i), WILDCARD).otherwise(
            token
        ),
    )
    return (
        _example_tokens(texts.join(_examples_by_document(template_shapes), "document"))
        .join(variables, "shape", "left")
        .withColumn("template", array_join(template_tokens, " "))
        .select("template_id", "template", "documents", "lines", "first_doc_id")
    )
