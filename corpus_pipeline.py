"""Five-stage pipeline that turns raw documents into a tokenised training sequence.

Each stage takes the session, the previous stage's output and the data directory. All but the last
return the ``documents`` schema and are materialised to shared storage, so losing an executor
recomputes at most the current stage. Every stage processes texts without truncation, returns no
rows for empty input, and drops any extra columns regardless of name. A null ``lang`` or ``n_chars``
does not affect the result, and a null ``source`` is treated as a regular source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from trailwatch.llm import line_dedup, mixing, queries, simhash, toxicity
from trailwatch.sources.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a tagger trained on the data directory's labels.

    Null and empty texts are kept. Duplicate rows are kept or dropped together, and ids are ignored.
    """
    tagger = queries.train_tagger_from_folder(spark, sf_dir)
    return toxicity.drop_toxic(docs.select(*DOCUMENT_COLUMNS), tagger)


def drop_template_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take recurring lines out of all texts but the first that has them, and recount ``n_chars``.

    Exact copies stay equal or are emptied, so the next stage still finds them. A near copy that
    loses a passage to its original keeps only the lines that are its own. Every row stays, also if
    it is repeated, has no id, or its text is null, empty or emptied.
    """
    cleaned_df = line_dedup.drop_recurring_lines(docs, keep_copies_equal=True)
    return cleaned_df.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates.

    Null and empty texts form one group. A repeated row stays once, and a row without an id goes.
    """
    return simhash.drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), **queries.SIMHASH_OPTIONS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row for each time a document is sampled into the mix, in curriculum order.

    Null and empty texts are excluded, duplicate rows count separately, and the smaller id wins ties.
    """
    mixed_df = mixing.mix_sources(docs.select(*DOCUMENT_COLUMNS), **queries.MIX_OPTIONS)
    return mixed_df.select(*DOCUMENT_COLUMNS)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row of the mix as token ids, with digests of the ids and of the decoded text.

    ``position`` is the zero-based row number in the mix; sort by it to restore curriculum order.
    Null and empty texts produce no token ids. Duplicate rows are encoded separately.
    """
    numbered_df = mixing.with_row_numbers(docs, "position")
    return queries.encode_with_digests(numbered_df.select("doc_id", "position", "text"))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_template_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the data directory's ``documents`` table."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    for stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
