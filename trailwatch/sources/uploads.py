"""Load uploaded batches of historical audit records into the history log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    json_array_length,
    lit,
    posexplode_outer,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from trailwatch.functions.columns import first_match, text_or_empty
from trailwatch.functions.documents import (
    json_boolean,
    json_instant,
    json_number,
    json_text,
    parse_json_objects,
)
from trailwatch.functions.matching import has_substring
from trailwatch.functions.signals import is_after_hours
from trailwatch.functions.times import DAY, timestamp_literal, utc_date
from trailwatch.operators.grouping import union_all
from trailwatch.policy import DEFAULT_POLICY, Policy
from trailwatch.sources.feeds import HISTORY_TIME_EXPR
from trailwatch.sources.partitioned import DayPartitionedLog
from trailwatch.sources.schemas import HISTORY_FIELDS
from trailwatch.sources.scratch import cached

RECORD_COLUMNS = ("upload_id", "record_no", "time_generated", *HISTORY_FIELDS)

_HISTORY_IMPORT_LOAD_ID = "adopted-history"
_DEFAULT_APPLICATION = "SqlClient"
_PARSERS_BY_SUFFIX = {
    "_s": json_text,
    "_t": json_instant,
    "_b": json_boolean,
    "_d": json_number,
}
_DERIVED_COLUMNS = (
    "source_type_s",
    "schema_name_s",
    "is_sensitive_object_b",
    "is_after_hours_b",
)
# Each history column name is its JSON key followed by a type suffix.
_UPLOAD_FIELD_SUFFIXES = {
    name[:-2]: name[-2:] for name in HISTORY_FIELDS if name not in _DERIVED_COLUMNS
}


def parse_uploads(uploads_df: DataFrame) -> DataFrame:
    """Parse ``body`` into ``records``, an array of typed structs.

    ``records`` is null unless the body is a complete JSON array of objects.
    """

    def parse_record(record: Column) -> Column:
        fields = (
            _PARSERS_BY_SUFFIX[suffix](record[key]).alias(key + suffix)
            for key, suffix in _UPLOAD_FIELD_SUFFIXES.items()
        )
        return struct(*fields)

    return uploads_df.withColumn(
        "records",
        transform(parse_json_objects("body", _UPLOAD_FIELD_SUFFIXES), parse_record),
    )


def explode_upload_records(
    parsed_df: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Explode the output of ``parse_uploads`` into one history row per record."""
    exploded_df = parsed_df.select(
        "upload_id",
        col("received_at").alias("time_generated"),
        posexplode_outer("records").alias("record_no", "record"),
    )
    # With a non-outer explode, Spark would infer a filter that parses each body a second time.
    flattened_df = exploded_df.filter(isnotnull("record_no")).select("*", "record.*")
    return add_derived_history_columns(flattened_df, policy).select(*RECORD_COLUMNS)


def add_derived_history_columns(
    records_df: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Default the application name and add derived columns, which are never read from uploads."""
    return records_df.withColumns(
        {
            "source_type_s": lit("History"),
            "application_name_s": coalesce(
                "application_name_s", lit(_DEFAULT_APPLICATION)
            ),
            "schema_name_s": substring_index("object_name_s", ".", 1),
            "is_sensitive_object_b": has_substring(
                text_or_empty("object_name_s"), policy.restricted_objects
            ),
            "is_after_hours_b": is_after_hours(policy, "event_time_t"),
        }
    )


def get_rejected_uploads(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid uploads that ``explode_upload_records`` drops, each with a ``reason``."""
    body = text_or_empty("body")
    reason = first_match(
        [
            (body.rlike(r"\A\s*+\z"), "the body is empty"),
            (~body.rlike(r"\A\s*+\["), "the body is not a JSON array"),
            (isnull(json_array_length(body)), "the array is cut off or malformed"),
        ],
        "the body holds something besides an array of objects",
    )
    return (
        parsed_df.filter(isnull("records")).drop("records").withColumn("reason", reason)
    )


def build_load_report(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Report history row counts before and after a load, and the rows added, per event date."""
    sign = col("sign")
    return (
        union_all(
            [before_df.withColumn("sign", lit(-1)), after_df.withColumn("sign", lit(1))]
        )
        .groupBy(utc_date("event_time_t").alias("event_date"))
        .agg(
            count_if(sign < 0).alias("rows_before"),
            F.sum(sign).alias("rows_added"),
            count_if(sign > 0).alias("rows_after"),
            F.sum(when(col("is_sensitive_object_b"), sign)).alias("sensitive_added"),
            F.sum(when(col("is_after_hours_b"), sign)).alias("after_hours_added"),
        )
        .fillna(0)
    )


class HistoryLog:
    """Audit history partitioned by event date, with a quarantine table for rejected uploads.

    Rows imported from an existing history table are keyed by ``record_id``. Uploaded rows are
    keyed by ``upload_id`` and ``record_no``.
    """

    def __init__(
        self, spark: SparkSession, path: str, policy: Policy = DEFAULT_POLICY
    ) -> None:
        self.records = DayPartitionedLog(spark, f"{path}/records", HISTORY_TIME_EXPR)
        self.rejects = DayPartitionedLog(spark, f"{path}/rejects", "received_at")
        self._policy = policy

    def read(self, start: datetime | None = None) -> DataFrame:
        """Read the log as a history table, optionally pruning the days before ``start``."""
        df = self.records.read_from(start) if start else self.records.read()
        record_id = coalesce("record_id", xxhash64("upload_id", "record_no"))
        return df.withColumn("record_id", record_id)

    def adopt(self, history_df: DataFrame) -> None:
        """Import an existing history table. Later calls have no effect."""
        null_upload_keys = {
            "upload_id": lit(None).cast("long"),
            "record_no": lit(None).cast("int"),
        }
        self._append(history_df.withColumns(null_upload_keys), _HISTORY_IMPORT_LOAD_ID)

    def has_adopted(self) -> bool:
        """Return whether a history table has been imported."""
        return self.records.has(_HISTORY_IMPORT_LOAD_ID)

    def as_if_adopted(self, history_df: DataFrame) -> DataFrame:
        """Preview the log's rows after ``adopt``, without writing anything."""
        if not self.records.exists():
            return history_df
        existing_df = self.records.read()
        return (
            existing_df if self.has_adopted() else union_all([existing_df, history_df])
        )

    def load(self, uploads_df: DataFrame, name: str | None = None) -> None:
        """Append all records from valid uploads and quarantine the invalid uploads."""
        parsed_df = parse_uploads(uploads_df)
        with cached(parsed_df):
            rejected_df = _filter_new_uploads(
                self.rejects, get_rejected_uploads(parsed_df)
            )
            self.rejects.append(
                rejected_df.withColumn("event_date", utc_date("received_at"))
            )
            records_df = explode_upload_records(parsed_df, self._policy)
            self._append(
                records_df.withColumn("record_id", lit(None).cast("long")), name
            )

    def backfill(
        self,
        uploads_df: DataFrame,
        as_of: datetime,
        force: bool = False,
        cooldown: timedelta = 80 * DAY,
    ) -> bool:
        """Load the uploads that are not yet in the log, and return whether the load ran.

        Unless ``force`` is set, skip the load if any row was loaded after ``as_of - cooldown``.
        """
        self.records.resume()
        if self.records.exists() and not force:
            is_recently_loaded = col("time_generated") > timestamp_literal(
                as_of - cooldown
            )
            if not self.records.read().filter(is_recently_loaded).isEmpty():
                return False
        self.load(_filter_new_uploads(self.records, uploads_df))
        return True

    def _append(self, records_df: DataFrame, name: str | None) -> None:
        event_date = utc_date("event_time_t").alias("event_date")
        self.records.append(
            records_df.select("record_id", *RECORD_COLUMNS, event_date), name
        )


def _filter_new_uploads(table: DayPartitionedLog, uploads_df: DataFrame) -> DataFrame:
    table.resume()
    if not table.exists():
        return uploads_df
    return uploads_df.join(
        table.read().select("upload_id").distinct(), "upload_id", "left_anti"
    )
