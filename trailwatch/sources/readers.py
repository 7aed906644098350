"""Batch and streaming readers for input tables in Parquet, JSON Lines or CSV."""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType, VariantType

from trailwatch.functions.columns import quote_identifier, sql_text
from trailwatch.functions.times import as_utc
from trailwatch.sources.files import Folder
from trailwatch.sources.loads import DAY_COLUMN
from trailwatch.sources.schemas import TableSchema

# Fail fast on malformed rows: an audit trail must not lose rows silently.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST", "timeZone": "UTC"},
    "csv": {
        "mode": "FAILFAST",
        "timeZone": "UTC",
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
    },
}
# The default value that Spark returns for a column that is missing from a Parquet file.
_MISSING_COLUMN_SENTINEL = "(this file has no such column)"
# Maps each declared type to the other Parquet types that Spark can read as it without loss.
_COMPATIBLE_TYPES = {
    "smallint": ("tinyint",),
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("float",),
    "timestamp": ("timestamp_ntz",),
}


class InputTable:
    """An input table stored as a file or directory ``<name>.parquet``, ``.json`` or ``.csv``."""

    def __init__(self, spark: SparkSession, data_dir: str, schema: TableSchema) -> None:
        self.spark = spark
        self.schema = schema
        self._folder = Folder(spark, data_dir)
        available_formats = (
            name for name in FORMAT_OPTIONS if self._folder.has(f"{schema.name}.{name}")
        )
        self._format = next(available_formats, None)
        self._name = f"{schema.name}.{self._format}"

    @property
    def exists(self) -> bool:
        """Whether the table exists in any supported format."""
        return self._format is not None

    def read(self, start: datetime | None = None) -> DataFrame:
        """Read the table with its declared schema. Raise ``FileNotFoundError`` if it is missing.

        If it is partitioned by day, as in a ``FeedStore``, the days before ``start`` are pruned.
        """
        df = self._load(self.spark.read, self._name)
        if start and (DAY_COLUMN, "date") in df.dtypes:
            df = df.filter(col(DAY_COLUMN) >= as_utc(start).date())
        return df.drop("load", DAY_COLUMN)

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame with the same schema if it is missing."""
        if self.exists:
            return self.read()
        null_columns = (
            lit(None).cast(dtype).alias(name)
            for name, dtype in self.schema.columns.items()
        )
        return self.spark.range(0).select(*null_columns).limit(0)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that picks up new files as they arrive."""
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source requires a directory or a glob, so wrap a single file in a glob.
        is_single_file = self.exists and self._folder.has_file(self._name)
        return self._load(reader, f"{{{self._name}}}" if is_single_file else self._name)

    def as_sql(self, or_empty: bool = False) -> str:
        """Return SQL that reads the files at query time. Optional columns are not supported."""
        columns = self.schema.columns
        if or_empty and not self.exists:
            null_columns = (
                f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns.items()
            )
            return f"SELECT {', '.join(null_columns)} WHERE false"
        self._require()
        path = quote_identifier(self._folder.qualified(self._name))
        options = self._options()
        if self._format == "json":
            options_sql = ", ".join(
                sql_text(part) for option in options.items() for part in option
            )
            parse_expr = (
                f"from_json(value, {sql_text(self.schema.ddl())}, map({options_sql}))"
            )
            return f"SELECT inline(array({parse_expr})) FROM text.{path} WHERE trim(value) <> ''"
        select_list = ", ".join(
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in columns.items()
        )
        options_sql = ", ".join(
            f"{name} = {sql_text(value)}" for name, value in options.items()
        )
        return f"SELECT {select_list} FROM {self._format}.{path}" + (
            options_sql and f" WITH ({options_sql})"
        )

    def schema_problems(self) -> list[str]:
        """Return a message for each mismatch between the files and the declared schema.

        Checks column names and types for Parquet, and only names for CSV. In JSON, a missing key
        reads as null. Type errors in JSON or CSV are only detected at read time.
        """
        stored_types = (
            self._stated_columns() if self._format in ("parquet", "csv") else {}
        )
        if not stored_types:
            return []
        problems = []
        for name, declared_type in self.schema.columns.items():
            if name not in stored_types and name not in self.schema.optional:
                problems.append(f"{self.schema.name} lacks the column {name}")
            elif self._format == "parquet" and not _is_type_compatible(
                stored_types.get(name, declared_type), declared_type
            ):
                problems.append(
                    f"{self.schema.name}.{name} is {stored_types[name]}, not {declared_type}"
                )
        return problems

    def _load(self, reader: DataFrameReader | DataStreamReader, name: str) -> DataFrame:
        self._require()
        # CSV columns are matched by position, so the read schema must follow the header order.
        header = self._stated_columns() if self._format == "csv" else None
        read_schema = StructType.fromDDL(self.schema.ddl(header or None))
        for column in self.schema.stand_ins:
            if self._format == "parquet":
                read_schema[column].metadata = {
                    "EXISTS_DEFAULT": f"'{_MISSING_COLUMN_SENTINEL}'"
                }
            elif self._format == "json":
                read_schema[column].dataType = VariantType()
        reader = reader.options(**self._options())
        return self._with_stand_ins(
            reader.load(self._folder / name, self._format, read_schema)
        )

    def _require(self) -> None:
        if not self.exists:
            raise FileNotFoundError(
                f"no table {self.schema.name} in {self._folder.path}"
            )

    def _options(self) -> dict[str, str]:
        line_sep_option = {"lineSep": self._row_end()} if self._format == "csv" else {}
        return FORMAT_OPTIONS[self._format] | line_sep_option

    def _row_end(self) -> str:
        """Detect the CSV line separator. Without it, Spark also normalizes quoted line breaks.

        All files in a table must use the same line separator as the first. A file that does not
        fails header validation, which aborts the read.
        """
        header = self.spark.read.text(self._folder / self._name, lineSep="\n").first()
        return "\r\n" if header and header.value.endswith("\r") else "\n"

    def _with_stand_ins(self, df: DataFrame) -> DataFrame:
        """Apply fallbacks to missing columns, but not nulls: per file in Parquet, per row in JSON.

        When read as a variant, a JSON ``null`` is a value, and only a missing key is SQL null.
        """
        for name, fallback_sql in self.schema.stand_ins.items():
            if self._format == "parquet":
                filled_column = expr(
                    f"if({name} = '{_MISSING_COLUMN_SENTINEL}', {fallback_sql}, {name})"
                )
                df = df.withColumn(name, filled_column)
            elif self._format == "json":
                cast_sql = f"CAST({name} AS {self.schema.columns[name]})"
                df = df.withColumn(
                    name, expr(f"if({name} IS NULL, {fallback_sql}, {cast_sql})")
                )
        return self.schema.complete(df)

    def _stated_columns(self) -> dict[str, str]:
        """Return the columns in the Parquet footer or CSV header, or ``{}`` if no files exist."""
        options = FORMAT_OPTIONS[self._format]
        try:
            inferred_df = self.spark.read.load(
                self._folder / self._name, self._format, **options
            )
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return {}
        return {name.lower(): dtype for name, dtype in inferred_df.dtypes}


def _is_type_compatible(stored_type: str, declared_type: str) -> bool:
    return stored_type == declared_type or stored_type in _COMPATIBLE_TYPES.get(
        declared_type, ()
    )
