"""Per-user policy from the staff directory: role, working hours, privilege and allowed schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_remove,
    coalesce,
    col,
    create_map,
    explode,
    isnotnull,
    lit,
    lower,
    max_by,
    regexp_like,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from trailwatch.functions.columns import render_template
from trailwatch.functions.matching import term_pattern
from trailwatch.operators.joins import lookup_join

ALL_SCHEMAS = "all"


def get_current_profiles(directory: DataFrame) -> DataFrame:
    """Deduplicate the directory by lower-cased name (``user_key``), keeping the highest id.

    ``scope_pattern`` is a regex that matches any of ``allowed_schemas`` as a term. Both columns are
    null for a profile with no schema restriction.
    """
    profile_struct = struct(
        col("user_name").alias("profile_name"),
        "role_name",
        col("is_privileged").alias("is_privileged_user"),
        col("normal_working_hours_start").cast("int").alias("start_hour"),
        col("normal_working_hours_end").cast("int").alias("end_hour"),
        "expected_schemas",
    )
    parsed_schemas = transform(
        split(lower("expected_schemas"), ","), lambda name: trim(name)
    )
    schemas = sort_array(array_distinct(array_remove(parsed_schemas, "")))
    is_restricted = (size(schemas) > 0) & ~array_contains(schemas, ALL_SCHEMAS)
    return (
        directory.groupBy(lower("user_name").alias("user_key"))
        .agg(max_by(profile_struct, "profile_id").alias("entry"))
        .select("user_key", "entry.*")
        .withColumn("allowed_schemas", when(is_restricted, schemas))
        .withColumn("scope_pattern", term_pattern("allowed_schemas"))
        .drop("expected_schemas")
    )


def with_profile(rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join the user's profile. Unmatched rows get nulls and ``is_privileged_user`` false."""
    keyed_rows = rows.drop(*profiles.columns).withColumn("user_key", lower("user_name"))
    is_privileged = coalesce("is_privileged_user", lit(False))
    return lookup_join(keyed_rows, profiles, ["user_key"]).withColumn(
        "is_privileged_user", is_privileged
    )


def has_role(roles: Sequence[str]) -> Column:
    """Check whether the profile has one of the given roles."""
    return col("role_name").isin(*roles)


def is_outside_scope(*column_names: str) -> Column:
    """Check whether the profile restricts schemas and no given column mentions an allowed one."""
    condition = isnotnull("scope_pattern")
    for column_name in column_names:
        condition &= ~regexp_like(column_name, "scope_pattern")
    return condition


def user_class() -> Column:
    """Classify the user as 'Privileged' or 'Standard'."""
    return when(col("is_privileged_user"), "Privileged").otherwise("Standard")


def build_policy_rows(profiles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Flatten profiles and the sensitive object catalog to ``(kind, subject, setting)`` rows."""
    settings = create_map(
        lit("role"),
        array("role_name"),
        lit("hours"),
        array(render_template("{start_hour}-{end_hour}")),
        lit("privileged"),
        when(col("is_privileged_user"), array(lit("true"))),
        lit("scope"),
        col("allowed_schemas"),
    )
    user_rows = profiles.select(
        "user_key", explode(settings).alias("kind", "settings")
    ).select(
        "kind", col("user_key").alias("subject"), explode("settings").alias("setting")
    )
    object_rows = catalog.select(
        lit("sensitive").alias("kind"),
        lower(render_template("{schema_name}.{object_name}")).alias("subject"),
        col("sensitivity_level").alias("setting"),
    )
    return user_rows.unionByName(object_rows.distinct())
