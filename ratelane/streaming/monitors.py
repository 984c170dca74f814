"""Streaming metrics that are updated as loads, corrections and quotes arrive, including arbitrarily late data."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelane.functions.aggregates import percentage_error
from ratelane.functions.dates import utc_day
from ratelane.functions.numbers import is_outside
from ratelane.operators import market
from ratelane.operators.columns import union_by_name, union_with_tag
from ratelane.operators.features import rate_per_mile
from ratelane.operators.joins import join_summary, salted_join
from ratelane.operators.outliers import with_iqr_bounds
from ratelane.operators.quantiles import column_quartiles
from ratelane.schemas import LOAD_MEASURES
from ratelane.session import run_concurrently
from ratelane.sources.scratch import checkpoint
from ratelane.sources.tables import read_table
from ratelane.streaming.runs import StreamRun
from ratelane.streaming.tables import latest_by, part_of, parts_in, summed_by

# IDs are assigned in booking order, so loads whose IDs differ only in this many trailing digits share a partition.
ID_PARTITION_DIGITS = 5


def stream_daily_rates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return load counts and rate statistics per day and equipment type."""
    run = StreamRun("daily_rates", spark, input_dir, output_dir)
    table = run.table("daily_rates", latest_by("date", "equipment"))
    daily_stats = (
        run.source("loads")
        .dropna(subset=["posted_rate", "equipment"])
        .groupBy("date", "equipment")
        .agg(
            F.count("*").alias("n"),
            F.avg("posted_rate").alias("mean_rate"),
            F.min("posted_rate").alias("min_rate"),
            F.max("posted_rate").alias("max_rate"),
            F.avg(rate_per_mile()).alias("mean_rate_per_mile"),
        )
    )
    run.drain(daily_stats.writeStream.outputMode("update").foreachBatch(table.add))
    return table.read()


def stream_quality_monitor(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the feed's missing-value and outlier statistics per received day and numeric column.

    The first run computes IQR bounds from the priced loads and persists them, so every day uses the same thresholds.
    """
    run = StreamRun("quality_monitor", spark, input_dir, output_dir)
    iqr_bounds = run.outputs.stored_table("fences")
    if iqr_bounds is None:
        quartiles = column_quartiles(
            read_table(spark, input_dir, "loads"), LOAD_MEASURES
        )
        iqr_bounds = run.outputs.table("fences", with_iqr_bounds(quartiles).coalesce(1))

    messages = run.source("load_updates").dropDuplicates(["update_id"])
    dated_messages = messages.withColumn("received_day", utc_day(F.col("received_at")))
    unpivoted_df = dated_messages.unpivot(
        "received_day", LOAD_MEASURES, "column_name", "value"
    )
    values_with_bounds = join_summary(unpivoted_df, iqr_bounds, ["column_name"], "left")
    daily_stats = values_with_bounds.groupBy("received_day", "column_name").agg(
        F.count("*").alias("n_messages"),
        F.count_if(F.isnull("value")).alias("n_missing"),
        F.count_if(
            is_outside(F.col("value"), F.col("iqr_lower"), F.col("iqr_upper"))
        ).alias("n_outside"),
        F.avg("value").alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    table = run.table("feed_quality", latest_by("received_day", "column_name"))
    run.drain(daily_stats.writeStream.outputMode("update").foreachBatch(table.add))
    return table.read()


def stream_market_level(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the trailing market level for each day that has open loads.

    An exact median can't be updated from a summary, so value counts are stored per day, and each batch
    recomputes the windows that contain any of its days.
    """
    run = StreamRun("market_level", spark, input_dir, output_dir)
    counts_table = run.table("market_tally", summed_by("date", "column_name", "value"))
    levels_table = run.table("market_levels", latest_by("window_end"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = checkpoint(market.market_tally(batch_df))
        counts_table.add(batch_counts, batch_id)
        batch_days = {
            day for (day,) in batch_counts.select("date").distinct().collect()
        }
        stored_days = {
            row.window_end
            for prev_df in levels_table.read_before(batch_id)
            for row in prev_df.collect()
        }
        affected_days = {
            day + timedelta(offset)
            for day in batch_days
            for offset in range(market.LOOKBACK_DAYS + 1)
        }
        levels_table.add(
            market.trailing_levels(
                counts_table.read(), affected_days & (batch_days | stored_days)
            ),
            batch_id,
        )

    run.drain(run.source("open_loads").writeStream.foreachBatch(process_batch))
    return levels_table.read()


def stream_quote_errors(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return error metrics per pricer and load date from separate quote and load streams.

    Either side may arrive arbitrarily late. A stream-stream join would keep both in state indefinitely and send all
    quotes for one load to a single task. Instead, rates are written to a table and only unmatched quotes are buffered.
    Each batch reads only the rate partitions for its quotes' IDs and the pending-quote partitions for its loads' IDs.
    """
    run = StreamRun("quote_errors", spark, input_dir, output_dir)
    partition = part_of(F.left("load_id", F.length("load_id") - ID_PARTITION_DIGITS))
    rates_table = run.table("posted_rates", part=partition)
    pending_table = run.table("awaiting_load", part=partition)
    sums_table = run.table("quote_error_sums", summed_by("pricer", "date"))
    errors_table = run.table("quote_errors")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events = checkpoint(batch_df)
        new_rates = events.filter("side = 'load'").select(
            "load_id", "date", "posted_rate"
        )
        new_quotes = events.filter("side = 'quote'").select(
            "load_id", "pricer", "quoted_rate"
        )
        rates_table.add(new_rates, batch_id)
        updated_partitions = parts_in(new_rates, partition)
        quotes = union_by_name(
            [new_quotes, *pending_table.read_before(batch_id, updated_partitions)]
        )
        quoted_loads = rates_table.read(parts_in(quotes, partition)).join(
            quotes.select("load_id").distinct(), "load_id"
        )
        joined_df = checkpoint(salted_join(quotes, quoted_loads, ["load_id"], "left"))
        unmatched_quotes = joined_df.filter("posted_rate IS NULL").select(
            *quotes.columns
        )
        run_concurrently(
            spark,
            [
                lambda: pending_table.replace(
                    unmatched_quotes, batch_id, updated_partitions
                ),
                lambda: sums_table.add(
                    _error_sums(joined_df.filter("posted_rate IS NOT NULL")), batch_id
                ),
            ],
        )
        metric_exprs = [
            "absolute / n AS mae",
            "sqrt(squared / n) AS rmse",
            "percentage / n AS mape",
        ]
        errors_table.replace(
            sums_table.read().selectExpr("pricer", "date", "n", *metric_exprs), batch_id
        )

    streams = {
        "quote": run.source("rate_quotes")
        .dropna(subset=["load_id", "quoted_rate"])
        .dropDuplicates(),
        "load": run.source("loads").select("load_id", "date", "posted_rate").dropna(),
    }
    run.drain(union_with_tag(streams, "side").writeStream.foreachBatch(process_batch))
    return errors_table.read()


def _error_sums(matched_quotes: DataFrame) -> DataFrame:
    actual = F.col("posted_rate")
    quoted = F.col("quoted_rate")
    return matched_quotes.groupBy("pricer", "date").agg(
        F.count("*").alias("n"),
        F.sum(F.abs(actual - quoted)).alias("absolute"),
        F.sum(F.pow(actual - quoted, 2)).alias("squared"),
        F.sum(percentage_error(actual, quoted)).alias("percentage"),
    )
