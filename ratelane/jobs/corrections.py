"""Incremental jobs that upsert new and corrected loads into stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelane.functions.dates import utc_day, year_month
from ratelane.operators import updates
from ratelane.operators.features import with_row_features
from ratelane.schemas import LOADS
from ratelane.session import run_concurrently
from ratelane.sources.outputs import Outputs
from ratelane.sources.partitioned import PartitionedTable
from ratelane.sources.scratch import checkpoint
from ratelane.sources.tables import require_tables


def merge_load_updates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the change feed into the priced loads table, initialized from ``loads``, and return the merged table.

    ``action`` records whether a row was ``kept``, ``updated`` or ``inserted`` since initialization. Invalid messages
    are quarantined with a reason. The table is partitioned by month, and later runs rewrite only affected partitions.
    """
    loads, feed = require_tables(spark, input_dir, "loads", "load_updates")
    publisher = Outputs(spark, output_dir)
    table = PartitionedTable(spark, publisher.path("merged_loads"), "load_month")

    def merge() -> DataFrame:
        initial = _with_month(
            updates.as_unversioned(loads).withColumn("action", F.lit("kept"))
        )
        changes = updates.changes(
            table.read() if table.exists else initial, feed, ["action", "load_month"]
        )
        action = F.when(
            F.col("old_action").isin("kept", "updated"), "updated"
        ).otherwise("inserted")
        upserts = checkpoint(_with_month(changes).withColumn("action", action))
        months = _get_affected_months(upserts) if table.exists else []
        rows = updates.replace_rows(
            table.read(months) if table.exists else initial, upserts
        )
        table.replace(months, rows.hint("rebalance", "load_month"), progress=None)
        return table.read()

    merged, _ = run_concurrently(
        spark,
        [merge, lambda: publisher.table("invalid_updates", updates.invalid(feed))],
    )
    return merged.select(*LOADS.names, "action", "update_id")


def refresh_monthly_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change feed by quarter to a month-partitioned feature table and return a monthly summary.

    Only partitions with added, removed or updated loads are rewritten. The table tracks the number of messages
    processed per quarter, so later runs skip completed quarters and reprocess any that have new messages.
    """
    loads, feed = require_tables(spark, input_dir, "loads", "load_updates")
    table = PartitionedTable(
        spark, Outputs(spark, output_dir).path("monthly_features"), "load_month"
    )
    if not table.exists:
        table.replace(
            [], _build_monthly_features(updates.as_unversioned(loads)), progress={}
        )

    received_us = F.unix_micros("received_at")
    quarter = F.trunc(utc_day(F.col("received_at")), "quarter").cast("string")
    quarter_stats = (
        feed.groupBy(quarter)
        .agg(F.count("*"), F.min(received_us), F.max(received_us))
        .collect()
    )
    for quarter_start, message_count, min_us, max_us in sorted(quarter_stats):
        if table.progress.get(quarter_start) != message_count:
            in_quarter = F.col("received_at").between(
                F.timestamp_micros(F.lit(min_us)), F.timestamp_micros(F.lit(max_us))
            )
            _apply_messages(
                table,
                feed.filter(in_quarter),
                progress={**table.progress, quarter_start: message_count},
            )

    return (
        table.read()
        .groupBy("load_month")
        .agg(
            F.count("*").alias("n_loads"),
            F.count("update_id").alias("n_changed"),
            F.avg("posted_rate").alias("mean_rate"),
            F.avg("haversine_miles").alias("mean_haversine_miles"),
            F.avg("weight_per_mile").alias("mean_weight_per_mile"),
        )
    )


def _with_month(loads: DataFrame) -> DataFrame:
    return loads.withColumn("load_month", year_month(F.col("date")))


def _build_monthly_features(loads: DataFrame) -> DataFrame:
    """Add features and ``load_month``, rebalancing so that small partitions write one file and large ones several."""
    return with_row_features(_with_month(loads).hint("rebalance", "load_month"))


def _get_affected_months(upserts: DataFrame) -> list[str]:
    months = (
        upserts.select(F.explode(F.array("load_month", "old_load_month")))
        .dropna()
        .distinct()
    )
    return [month for (month,) in months.collect()]


def _apply_messages(
    table: PartitionedTable, messages: DataFrame, progress: dict[str, int]
) -> None:
    upserts = checkpoint(
        _build_monthly_features(updates.changes(table.read(), messages, ["load_month"]))
    )
    months = _get_affected_months(upserts)
    table.replace(months, updates.replace_rows(table.read(months), upserts), progress)
