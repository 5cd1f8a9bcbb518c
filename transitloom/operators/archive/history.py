"""Track changes to lines, journeys and operating dates between consecutive deliveries.

Rows are reduced to one per file before sorting. A line, group or subscription can have an unbounded
number of versions, so versions are first compared within short time buckets.
"""

from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    expr,
    first,
    inline,
    lag,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
    substring,
    when,
)

from transitloom.functions.calls import call_seconds
from transitloom.functions.ids import trip_id
from transitloom.operators.common.keys import first_per_key
from transitloom.operators.common.ordering import with_adjacent_rows
from transitloom.schema import CALL_ORDER, GROUP_KEY, LINE, ROUTE_KEY, VALIDITY
from transitloom.sources.scratch import materialize


def build_line_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from typed LINE records, one row per run of unchanged values."""
    per_file = first_per_key(lines, [*ROUTE_KEY, "file_name"], "line_no").withColumn(
        "files", lit(1)
    )
    per_file = materialize(per_file)
    versions = _merge_unchanged_versions(
        _merge_unchanged_versions(per_file, _sort_prefix(per_file, "file_name"))
    )
    version_window = Window.partitionBy(ROUTE_KEY).orderBy("file_name")
    return versions.select(
        *ROUTE_KEY,
        row_number().over(version_window).alias("version_no"),
        *LINE.attributes,
        col("file_name").alias("from_file"),
        lead("file_name").over(version_window).alias("to_file"),
        "files",
    )


def diff_journey_versions(passtimes: DataFrame, file_groups: DataFrame) -> DataFrame:
    """Return the journeys that each version of a group adds, removes, reroutes or retimes.

    Versions come from ``file_groups``, because a version with no valid records still counts.
    """
    version_keys = materialize(file_groups.select(*GROUP_KEY, "file_name"))
    time_bucket = _sort_prefix(version_keys, "file_name")
    versions = with_adjacent_rows(
        version_keys, GROUP_KEY, time_bucket, ["file_name"], "file_name"
    )

    calls = passtimes.select(
        *GROUP_KEY,
        "file_name",
        "line_no",
        *CALL_ORDER,
        trip_id().alias("trip_id"),
        *_call_seconds_columns(),
    )
    sorted_calls = sort_array(collect_list(struct(*CALL_ORDER, "arr", "dep")))
    journeys = (
        first_per_key(calls, ["trip_id", "file_name", *CALL_ORDER], "line_no")
        .groupBy("trip_id", "file_name", *GROUP_KEY)
        .agg(sorted_calls.alias("calls"))
        .join(versions, [*GROUP_KEY, "file_name"])
    )
    version_pairs = (
        _explode_comparison_sides(journeys)
        .groupBy("trip_id", "new_file", "old_file")
        .agg(
            first(when(~col("is_new"), col("calls")), ignorenulls=True).alias("old"),
            first(when(col("is_new"), col("calls")), ignorenulls=True).alias("new"),
        )
    )

    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old["userstopcode"] != new["userstopcode"], "rerouted")
        .when((old["arr"] != new["arr"]) | (old["dep"] != new["dep"]), "retimed")
    )
    return version_pairs.select(
        "new_file",
        "trip_id",
        "old_file",
        change_type.alias("change_type"),
        (new[0]["dep"] - old[0]["dep"]).alias("start_shift"),
    ).dropna(subset="change_type")


def diff_calendar_dates(dates: DataFrame, calendars: DataFrame) -> DataFrame:
    """Return the operating dates that each calendar adds or cancels relative to the previous one.

    Only the overlapping date range is compared, so a rolling horizon is not reported as a change.
    """
    distinct_dates = materialize(
        dates.select("file_name", *VALIDITY.columns).distinct()
    )
    date_ranges = distinct_dates.groupBy("file_name").agg(
        F.min("operationdate").alias("first"), F.max("operationdate").alias("last")
    )
    versions = with_adjacent_rows(
        calendars.join(date_ranges, "file_name", "left"),
        ["subscription"],
        substring("created", 1, len("yyyy-MM-ddTHH")),
        ["created", "file_name"],
        *date_ranges.columns,
    )

    other_version = when(col("is_new"), col("before")).otherwise(col("after"))
    change_type = when(bool_and("is_new"), "added").when(
        ~bool_or("is_new"), "cancelled"
    )
    return (
        _explode_comparison_sides(distinct_dates.join(versions, "file_name"))
        .where(
            col("operationdate").between(other_version["first"], other_version["last"])
        )
        .groupBy("subscription", "new_file", "old_file", *VALIDITY.columns)
        .agg(change_type.alias("change_type"))
        .dropna(subset="change_type")
    )


def _call_seconds_columns() -> list[Column]:
    return [seconds.alias(name) for name, seconds in call_seconds().items()]


def _sort_prefix(df: DataFrame, column: str) -> Column:
    """Return a bucket key for sorting strings: their common prefix plus a few more characters.

    The prefix length does not affect the final result, since any prefix preserves sort order.
    """
    min_value, max_value = df.select(F.min(column), F.max(column)).first()
    common_length = len(commonprefix([min_value or "", max_value or ""]))
    return substring(column, 1, max(common_length + len("ddTHH"), len("yyyy-MM-ddTHH")))


def _merge_unchanged_versions(versions: DataFrame, *extra_keys: Column) -> DataFrame:
    """Merge consecutive rows with identical line attributes, summing their ``files`` counts."""
    route_window = Window.partitionBy(*ROUTE_KEY, *extra_keys)
    version_window = route_window.orderBy("file_name")
    attributes = struct(*LINE.attributes)
    files_before = col("files_before")
    window_columns = {
        "changed": ~attributes.eqNullSafe(lag(attributes).over(version_window)),
        "files_before": F.sum("files").over(version_window) - col("files"),
        "all_files": F.sum("files").over(route_window),
    }
    file_count = (
        coalesce(lead(files_before).over(version_window), "all_files") - files_before
    )
    return (
        versions.withColumns(window_columns)
        .where("changed")
        .withColumn("files", file_count)
    )


def _explode_comparison_sides(df: DataFrame) -> DataFrame:
    """Emit each row as the new side against ``before`` and as the old side against ``after``."""

    def build_comparison(old: str, new: str, is_new: bool) -> Column:
        return expr(f"struct({old} AS old_file, {new} AS new_file, {is_new} AS is_new)")

    comparisons = array(
        build_comparison("before.file_name", "file_name", is_new=True),
        build_comparison("file_name", "after.file_name", is_new=False),
    )
    return df.select("*", inline(comparisons)).dropna(subset=["old_file", "new_file"])
