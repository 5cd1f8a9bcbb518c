"""Audit log of a feed's publish attempts, for the maintainers of the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from transitloom.operators.archive.selection import WRONG_TYPE
from transitloom.operators.common.keys import union_by_name
from transitloom.plans.publishing import PublishRequest, Release, publish_feed
from transitloom.sources.feed import read_feed
from transitloom.sources.incremental import BatchTable
from transitloom.sources.storage import join_path, exists

_COUNT_COLUMNS = (
    "current_calendars",
    "wrong_type_files",
    "missing_groups",
    "incomplete_subscriptions",
    "live_trips",
    "live_stop_times",
)
_SCHEMA = ", ".join(
    ["outcome string", "refusal string", *(f"{name} bigint" for name in _COUNT_COLUMNS)]
)


class ReleaseLog:
    """Log of each run's findings and the live feed's row counts after it, stored in ``work_dir``."""

    def __init__(self, spark: SparkSession, work_dir: str) -> None:
        self._runs = BatchTable(
            spark, join_path(work_dir, "releases"), _SCHEMA, "run_no"
        )

    def publish(self, request: PublishRequest, owner_settings: DataFrame) -> Release:
        """Run ``publish_feed`` and log the outcome, whether the feed was published or refused."""
        spark = self._runs.spark
        release = publish_feed(spark, request, owner_settings)
        metric_sources = {
            "current_calendars": release.findings.current_calendars(),
            "wrong_type_files": release.findings.files_judged(WRONG_TYPE),
            "missing_groups": release.findings.missing_groups(),
            "incomplete_subscriptions": release.findings.incomplete_subscriptions(),
        }
        if exists(spark, join_path(request.feed_dir, "trips.txt")):
            live_feed = read_feed(spark, request.feed_dir)
            metric_sources |= {
                "live_trips": live_feed["trips.txt"],
                "live_stop_times": live_feed["stop_times.txt"],
            }

        labelled_dfs = (
            df.select(lit(name).alias("subject")) for name, df in metric_sources.items()
        )
        entry = union_by_name(labelled_dfs).select(
            lit("refused" if release.refusal else "published").alias("outcome"),
            lit(release.refusal).cast("string").alias("refusal"),
            *(count_if(col("subject") == name).alias(name) for name in _COUNT_COLUMNS),
        )
        self._runs.write(entry, self._runs.last_batch() + 1)
        return release

    def entries(self) -> DataFrame:
        """Return all log entries, with a 1-based ``run_no`` and the ``refusal`` reason, if any."""
        return self._runs.read().select("run_no", "outcome", "refusal", *_COUNT_COLUMNS)
