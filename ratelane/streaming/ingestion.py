"""Streaming ingestion of loads from CSV lines and from a feed of updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelane.functions.logic import flag
from ratelane.operators import ingest, updates
from ratelane.operators.columns import union_by_name
from ratelane.schemas import LOADS
from ratelane.session import run_concurrently
from ratelane.sources.scratch import checkpoint
from ratelane.streaming.runs import StreamRun
from ratelane.streaming.tables import StreamTable, part_of, parts_in, summed_by

REJECTS = "streamed_rejects"
WAITING = "awaiting_header"
# Files whose IDs differ only in this many low-order bits share a partition.
FILE_PARTITION_BITS = 8


def stream_ingest_load_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse incoming CSV lines into the typed table, quarantine invalid ones, and return per-file line counts.

    Lines that arrive before their file's header count as rejected until it arrives, if ever; ``read_quarantine``
    returns them with the other rejects. They are reprocessed only when a header arrives in their partition.
    """
    run = StreamRun("ingest_load_files", spark, input_dir, output_dir)
    partition = part_of(F.shiftright("file_id", FILE_PARTITION_BITS))
    headers = run.table("headers", part=partition)
    pending = run.table(WAITING, part=partition)
    loads = run.table("streamed_loads")
    quarantine = run.table(REJECTS)
    file_stats = run.table("file_accounts", summed_by("file_id"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = checkpoint(batch_df)
        headers.add(ingest.header_verdicts(lines_df), batch_id)
        header_partitions = parts_in(lines_df.filter("line_no = 1"), partition)
        data_df = union_by_name(
            [
                ingest.data_lines(lines_df),
                *pending.read_before(batch_id, header_partitions),
            ]
        ).drop("reason")
        validated_df = checkpoint(
            ingest.judge_by_headers(
                data_df, headers.read(parts_in(lines_df, partition))
            )
        )
        has_header = F.isnotnull("header_ok")
        accepted_df = ingest.accepted(validated_df)
        run_concurrently(
            spark,
            [
                lambda: loads.add(accepted_df, batch_id),
                lambda: quarantine.add(
                    ingest.rejected(validated_df.filter(has_header)), batch_id
                ),
                lambda: pending.replace(
                    ingest.rejected(validated_df.filter(~has_header)),
                    batch_id,
                    header_partitions,
                ),
                lambda: file_stats.add(
                    _count_lines_per_file(lines_df, accepted_df), batch_id
                ),
            ],
        )

    run.drain(
        run.source("load_lines")
        .dropDuplicates(ingest.LINE_KEY)
        .writeStream.foreachBatch(process_batch)
    )
    return file_stats.read().selectExpr(
        "file_id",
        "n_headers > 0 AS header_ok",
        "n_lines",
        "n_skipped",
        "n_accepted",
        "n_lines - n_headers - n_skipped - n_accepted AS n_rejected",
    )


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return all lines currently rejected by ``stream_ingest_load_files``, with their rejection reasons."""
    return union_by_name(
        StreamTable(spark, f"{output_dir}/{name}").read() for name in (REJECTS, WAITING)
    )


def _count_lines_per_file(lines_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
    flags = {
        "n_lines": F.lit(1),
        "n_headers": flag(ingest.is_right_header()),
        "n_skipped": flag(ingest.is_blank()),
    }
    flagged_df = union_by_name(
        [
            lines_df.withColumns(flags),
            accepted_df.selectExpr("file_id", "1 AS n_accepted"),
        ]
    )
    return flagged_df.groupBy("file_id").agg(
        *(F.count_if(F.col(name) == 1).alias(name) for name in [*flags, "n_accepted"])
    )


def stream_latest_loads(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert and return the latest valid version of each load in the feed, quarantining invalid updates."""
    run = StreamRun("latest_loads", spark, input_dir, output_dir)
    latest_loads = run.table("latest_loads", _latest_with_version_count)
    quarantine = run.table("streamed_invalid_updates")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = checkpoint(batch_df)
        latest_df = _latest_with_version_count(
            updates.valid(updates_df).withColumn("n_versions", F.lit(1))
        )
        invalid_df = updates.invalid(updates_df)
        run_concurrently(
            spark,
            [
                lambda: latest_loads.add(latest_df, batch_id),
                lambda: quarantine.add(invalid_df, batch_id),
            ],
        )

    run.drain(
        run.source("load_updates")
        .dropDuplicates(["update_id"])
        .writeStream.foreachBatch(process_batch)
    )
    return latest_loads.read().select(*LOADS.names, "update_id", "n_versions")


def _latest_with_version_count(versions: DataFrame) -> DataFrame:
    latest = F.max_by(
        F.struct(*versions.drop("load_id", "n_versions").columns),
        F.struct(*updates.VERSION),
    )
    per_load_df = versions.groupBy("load_id").agg(
        latest.alias("newest"), F.sum("n_versions").alias("n_versions")
    )
    return per_load_df.select("load_id", "n_versions", "newest.*")
