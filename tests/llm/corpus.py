"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "  it's   WE'LL 12345 don't\n\n\nend \n",
    "ΟΔΟΣ İstanbul STRAẞE é ́x J̌ ﬁ 😀👩‍👩‍👧 漢字かな",
    "a  b  　  c\x85 \x1c d\x00 à  Ā  ",
    "x <|endoftext|>y  <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "ab" * 20_000,
]


def generate_text(
    num_words: int, seed: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    """Generate sentences of random words, each 2 to 8 letters long."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    ]
    return " ".join(word + "." * (i % 12 == 11) for i, word in enumerate(words))


def make_document(
    doc_id: int | None, text: str | None, lang="en", source="web"
) -> dict:
    """Build one row of the ``documents`` table."""
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_documents(texts: Iterable[str | None]) -> list[dict]:
    """Build document rows with sequential ids starting at 0."""
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def create_docs_df(
    spark: SparkSession, docs: list[dict], clashing: Iterable[str] = ()
) -> DataFrame:
    """Create a three-partition DataFrame of documents, with extra columns named in ``clashing``."""
    df = spark.createDataFrame(pa.Table.from_pylist(docs, SCHEMA)).repartition(3)
    return df.withColumns({name: lit("extra") for name in clashing})


def write_data_dir(data_dir: Path, docs: list[dict], **tables: pa.Table) -> str:
    """Write the documents and any other tables as Parquet and return the directory path."""
    for name, table in (
        tables | {"documents": pa.Table.from_pylist(docs, SCHEMA)}
    ).items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_table_rows(data_dir: Path, table_name: str = "documents") -> list[dict]:
    """Read a Parquet table from the data directory as a list of dicts."""
    return pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()


def get_tokenizer_path(name: str) -> str:
    """Return the path of the named public tokenizer."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))
