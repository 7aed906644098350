"""Queries that run each operator on the tables in a data folder, using production settings.

A data folder contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``,
``n_chars``), ``labels.parquet`` (``doc_id``, ``toxic``), ``benchmark.parquet`` (``item_id``,
``text``) and ``embeddings.parquet`` (``vec_id``, ``embedding``). Tokenizer files are read from
``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from trailwatch.llm import (
    bpe,
    clustering,
    jaccard,
    language_id,
    lexical_search,
    line_dedup,
    mixing,
    neighbours,
    quality,
    sharding,
    simhash,
    token_files,
    toxicity,
)
from trailwatch.llm.mixing import Schedule
from trailwatch.sources.scratch import (
    estimate_size_bytes,
    materialize,
    resolve_output_folder,
)

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SIMHASH_OPTIONS = {"shingle_words": 3, "max_distance": 2}
JACCARD_CONFIG = jaccard.JaccardConfig(shingle_words=3, percent=90)
# Mean weights are 5, 2 and 1. High-weight sources ramp down in training; low-weight ones ramp up.
MIX_OPTIONS = {
    "schedules": mixing.assign_round_robin(
        [Schedule.ramp(7, 3), Schedule.ramp(2, 2), Schedule.ramp(0.5, 1.5)]
    ),
    "budget": 1.5,
    "max_passes": 2,
}
_REPARTITION_BYTES_RANGE = range(4 << 20, 128 << 20)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data folder.

    Tables of 4 to 128 MiB with fewer files than cores are repartitioned to avoid idle cores.
    """
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    cores = spark.sparkContext.defaultParallelism
    if (
        estimate_size_bytes(df) in _REPARTITION_BYTES_RANGE
        and len(df.inputFiles()) < cores
    ):
        return df.repartition(cores)
    return df


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every document its SimHash fingerprint, and the first of its near duplicates."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), **SIMHASH_OPTIONS
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_with_digests(docs, tokenizer_dir).drop("ids")


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Replace ``text`` with its word-tokenizer ids, token count and round-trip SHA-256 digests."""
    codec = bpe.BytePairCodec.from_file(
        _get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    )
    return bpe.encode(docs, codec, decode_again=True).select(
        *docs.drop("text").columns,
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents and predict on all of them."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_in_fold(1, of=3)
    )
    model = language_id.train_language_model(docs.filter(~col("held_out")))
    predictions = language_id.identify_language(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from the weighted votes of the labelling rules."""
    scored, _ = quality.assess_quality(read_table(spark, data_dir, "documents"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines whose template recurs across documents from each document's text."""
    cleaned = line_dedup.drop_recurring_lines(read_table(spark, data_dir, "documents"))
    n_dropped = size("dropped_lines").alias("n_dropped")
    return cleaned.select("doc_id", "text", "n_lines", n_dropped, "dropped_lines")


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write token files and read back each document's location, length and checksum."""
    output_dir = resolve_output_folder(spark, out, "token_files")
    tokenizer_path = _get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(docs, output_dir, tokenizer_path, end_id)
    return token_files.read_token_files(spark, output_dir, with_ids=False)


def train_tagger_from_folder(
    spark: SparkSession, data_dir: str
) -> toxicity.ToxicityTagger:
    """Train the tagger on a data folder's labels, holding out a fifth of the documents."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_in_fold(0, of=5))
    return toxicity.train_on_documents(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and the spans of its toxic words."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(
        docs, train_tagger_from_folder(spark, data_dir)
    ).select(
        "doc_id",
        _is_in_fold(0, of=5).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "spans",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the training mix: each document's sampled amount, positions and stream offsets."""
    plan = mixing.plan_mix(read_table(spark, data_dir, "documents"), **MIX_OPTIONS)
    return mixing.with_stream_offsets(plan).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "positions",
        "offsets",
    )


def shard_assignments(
    spark: SparkSession, data_dir: str, *, shards: int = 40
) -> DataFrame:
    """Assign each document a shard and slot, balancing the shards by size in bytes."""
    sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.stored_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
    )
    return sharding.assign_shards(materialize(sizes), shards, col("size")).select(
        *("doc_id", "size", "text_crc32"),
        lit("bytes").alias("law"),
        *("shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
        "start",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str, *, k: int = 20) -> DataFrame:
    """Index all embeddings and find the top ``k`` by inner product for every twentieth id."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % 20 == 0)
    return neighbours.search(neighbours.build_graph(embeddings), queries, k)


def benchmark_matches(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return the top ``k`` BM25 matches for each benchmark item, to detect contamination."""
    index = lexical_search.build_index(read_table(spark, data_dir, "documents"))
    return lexical_search.search(index, read_table(spark, data_dir, "benchmark"), k)


def embedding_clusters(spark: SparkSession, data_dir: str, *, k: int = 16) -> DataFrame:
    """Return each embedding's cluster, with the cluster's inertia and a digest of its centroid.

    Inertia that overflows 64 bits is null here; ``clustering.cluster_vectors`` has the exact value.
    """
    result = clustering.cluster_vectors(
        read_table(spark, data_dir, "embeddings"), k, dimensions=64
    )
    total_inertia = result.clusters.agg(F.sum("inertia").try_cast("long")).first()[0]
    centroid_str = array_join(col("centroid").cast("array<string>"), ",")
    clusters = result.clusters.select(
        "cluster",
        col("inertia").try_cast("long").alias("cluster_inertia"),
        lit(total_inertia).cast("long").alias("inertia"),
        sha2(centroid_str, 256).alias("centroid_sha256"),
    )
    members = result.members.join(broadcast(clusters), "cluster")
    return members.select(
        "vec_id", "cluster", "distance", *clusters.columns[1:], "measured"
    )


def similar_text_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first id in each document's connected component, by trigram Jaccard similarity."""
    return jaccard.jaccard_components(
        read_table(spark, data_dir, "documents"), JACCARD_CONFIG
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _get_tokenizer_path(name: str, tokenizer_dir: str | None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
