"""Select deliveries for import, classify them for retention, and report missing planning data.

Calendars define the required service groups. The planning index maps each group to the planning
files that contain it. A file name that sorts later is treated as a newer version.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    desc,
    lit,
    when,
)

from transitloom.functions.clock import timestamp_ntz_literal
from transitloom.operators.archive.records import stage_records, to_typed_table
from transitloom.operators.common.keys import first_per_key
from transitloom.schema import GROUP_KEY, SERVICE_GROUP, VALIDITY
from transitloom.sources.archive import CALENDAR, PLANNING, Archive
from transitloom.sources.scratch import materialize

KEEP = "keep"
OBSOLETE = "obsolete"
WRONG_TYPE = "wrong_type"


def filter_calendar_files(archive: Archive, calendars: DataFrame) -> Archive:
    """Filter ``archive`` to the files listed in a calendar index."""
    return archive.in_folder(CALENDAR).only(calendars.select("file_name"))


def filter_planning_files(archive: Archive, df: DataFrame, name_column: str) -> Archive:
    """Filter ``archive`` to the planning files listed in ``name_column`` of ``df``."""
    return archive.in_folder(PLANNING).only(
        df.select(col(name_column).alias("file_name"))
    )


def with_run_numbers(
    planning_index: DataFrame, files: DataFrame, previous_runs: Sequence[datetime]
) -> DataFrame:
    """Reconstruct ``run_no`` for an index that was updated at the given times and again now."""
    missed_run_flags = [
        (col("landed_at") >= timestamp_ntz_literal(run)).cast("int")
        for run in previous_runs
    ]
    run_numbers = files.select(
        "delivery_id", sum(missed_run_flags, lit(1)).alias("run_no")
    )
    return planning_index.join(run_numbers, "delivery_id")


def get_latest_file_per_group(planning_index: DataFrame) -> DataFrame:
    """Return the maximum file name for each group as ``source_file``."""
    return planning_index.groupBy(GROUP_KEY).agg(
        F.max("file_name").alias("source_file")
    )


def select_files(dates: DataFrame, planning_index: DataFrame) -> DataFrame:
    """Select the planning files for the groups in ``dates``.

    A group's ``candidate_file`` is its most recently indexed file, and the candidates form the set
    of files to read. Its rows come from ``source_file``, the last file by name in that set that
    contains the group. A late-arriving correction with an earlier name therefore takes precedence,
    unless a later-named file containing the same group is also read. Both columns are null for
    groups without planning data.
    """
    required_groups = dates.select(GROUP_KEY).distinct()
    group_files = materialize(
        required_groups.join(
            planning_index.select(*GROUP_KEY, "file_name", "run_no"), GROUP_KEY, "left"
        )
    )
    candidates = first_per_key(
        group_files, GROUP_KEY, desc("run_no"), desc("file_name")
    )
    source_files = get_latest_file_per_group(
        group_files.join(candidates, "file_name", "semi")
    )
    candidate_files = candidates.select(
        *GROUP_KEY, col("file_name").alias("candidate_file")
    )
    return candidate_files.join(source_files, GROUP_KEY, "left")


def find_unplanned_dates(
    dates: DataFrame, calendars: DataFrame, planning_index: DataFrame
) -> DataFrame:
    """Return validity records for groups with no planning file, with their ``subscription``."""
    subscriptions = calendars.select("file_name", "subscription")
    return dates.join(planning_index, GROUP_KEY, "anti").join(
        subscriptions, "file_name"
    )


def missing_groups(unplanned_dates: DataFrame) -> DataFrame:
    """Summarize each group without planning data, attributing it to its maximum subscription."""
    return unplanned_dates.groupBy(GROUP_KEY).agg(
        F.max("subscription").alias("subscription"),
        count_distinct("operationdate").alias("dates"),
        F.min("operationdate").alias("first_date"),
    )


def incomplete_subscriptions(unplanned_dates: DataFrame) -> DataFrame:
    """Count groups without planning data per subscription; empty if all are complete."""
    return unplanned_dates.groupBy("subscription").agg(
        count_distinct(*GROUP_KEY).alias("missing_groups")
    )


def get_subscription_status(
    archive: Archive,
    all_calendars: DataFrame,
    current_calendars: DataFrame,
    planning_index: DataFrame,
) -> DataFrame:
    """Check each subscription for a current calendar and planning data for all dated groups.

    ``undeclared_groups`` counts groups with dates but no declaration; retention may discard their
    planning files.
    """
    records = stage_records(
        filter_calendar_files(archive, current_calendars), [SERVICE_GROUP, VALIDITY]
    )
    declarations = to_typed_table(records, SERVICE_GROUP).withColumn(
        "is_date", lit(False)
    )
    dates = (
        to_typed_table(records, VALIDITY)
        .drop("operationdate")
        .withColumn("is_date", lit(True))
    )
    is_declared = col("declared")
    has_dates = col("dated")
    count_conditions = {
        "declared_groups": is_declared,
        "dated_groups": has_dates,
        "undeclared_groups": has_dates & ~is_declared,
        "missing_groups": has_dates & col("source_file").isNull(),
    }
    counts_per_file = (
        declarations.unionByName(dates)
        .groupBy("file_name", *GROUP_KEY)
        .agg(
            bool_or(~col("is_date")).alias("declared"),
            bool_or("is_date").alias("dated"),
        )
        .join(get_latest_file_per_group(planning_index), GROUP_KEY, "left")
        .groupBy("file_name")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    status = (
        when(col("file_name").isNull(), "stale")
        .when(col("missing_groups") > 0, "incomplete")
        .otherwise("complete")
    )
    return (
        all_calendars.select("subscription")
        .distinct()
        .join(
            current_calendars.join(counts_per_file, "file_name", "left"),
            "subscription",
            "left",
        )
        .select("subscription", *count_conditions, status.alias("status"))
        .fillna(0, list(count_conditions))
    )


def classify_retention(
    headers: DataFrame,
    current_calendars: DataFrame,
    declared_groups: DataFrame,
    planning_index: DataFrame,
) -> DataFrame:
    """Assign each file in ``headers`` a retention ``verdict``: keep, obsolete or wrong_type.

    Retains ``current_calendars`` and the latest planning file for each of their
    ``declared_groups``, including groups that have no dates yet.
    """
    source_files = get_latest_file_per_group(planning_index).join(
        declared_groups.select(GROUP_KEY).distinct(), GROUP_KEY, "semi"
    )
    retained_files = (
        current_calendars.select(lit(CALENDAR).alias("folder"), "file_name")
        .union(source_files.select(lit(PLANNING), "source_file").distinct())
        .withColumn("kept", lit(True))
    )
    verdict = (
        when(col("kept"), KEEP).when(col("wrong_type"), WRONG_TYPE).otherwise(OBSOLETE)
    )
    return headers.join(retained_files, ["folder", "file_name"], "left").select(
        "folder", "file_name", verdict.alias("verdict")
    )
