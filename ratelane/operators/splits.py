"""Time-based train/holdout splits, so that models are always evaluated on loads later than their training data.

No global sort is needed: cutoffs are derived from daily load counts, which take only one row per calendar day.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelane.errors import InputError
from ratelane.operators.ranking import with_row_position
from ratelane.sources.scratch import create_local_df

# The name of each split, and the percentage of loads used for training.
SPLITS = {"80_20": 80, "70_30": 70}
MAIN_SPLIT = "80_20"
NUM_FOLDS = 5


@dataclass(frozen=True)
class Timeline:
    """Sorted distinct load dates and the cumulative load count before each; ``starts`` ends with the total."""

    days: list[date]
    starts: list[int]

    @classmethod
    def of(cls, loads: DataFrame) -> "Timeline":
        """Build a timeline from daily load counts."""
        daily_counts = dict(loads.groupBy("date").count().collect())
        if None in daily_counts:
            raise InputError(
                f"{daily_counts[None]} loads have no date, so they cannot be placed in time"
            )
        days = sorted(daily_counts)
        return cls(days, list(accumulate(map(daily_counts.get, days), initial=0)))

    @property
    def rows(self) -> int:
        """The number of loads."""
        return self.starts[-1]

    def day_at(self, position: int) -> date:
        """Return the date of the load at a zero-based position in date order."""
        return self.days[bisect_right(self.starts, position) - 1]

    def cutoff(self, split: str) -> date:
        """Return a split's first holdout date. Days are never divided, so the training set may be below its target size."""
        return self.day_at(self.rows * SPLITS[split] // 100) if self.days else date.max

    def train_rows(self, split: str) -> int:
        """Return the number of loads before a split's cutoff."""
        return self.starts[bisect_left(self.days, self.cutoff(split))]

    def is_train(self, split: str) -> Column:
        """Return a predicate for loads before a split's cutoff; it can be pushed down to the file scan."""
        return F.col("date") < F.lit(self.cutoff(split))

    def fold_starts(self, split: str) -> list[int]:
        """Return the start positions of folds 1 and up. Any remainder is spread over the first folds."""
        fold_size, remainder = divmod(self.train_rows(split), NUM_FOLDS)
        return [fold * fold_size + min(fold, remainder) for fold in range(1, NUM_FOLDS)]


def split_summary(loads: DataFrame) -> DataFrame:
    """Return each split's cutoff, and the row count and date range of its non-empty train and holdout sets."""
    timeline = Timeline.of(loads)
    rows = []
    for split in SPLITS:
        boundary = timeline.train_rows(split)
        for side, start, end in (
            ("train", 0, boundary),
            ("holdout", boundary, timeline.rows),
        ):
            if end > start:
                dates = timeline.day_at(start), timeline.day_at(end - 1)
                rows.append((split, side, timeline.cutoff(split), end - start, *dates))
    schema = "split string, side string, cutoff date, n long, first_date date, last_date date"
    return create_local_df(loads.sparkSession, rows, schema)


def _chronological_positions(loads: DataFrame, timeline: Timeline) -> DataFrame:
    """Return each load's position in the full timeline, ordered by date then id. ``loads`` must contain whole days."""
    max_daily_count = max(
        (end - start for start, end in pairwise(timeline.starts)), default=0
    )
    within_day = with_row_position(
        loads.select("load_id", "date"), ["date"], ["load_id"], max_daily_count
    )
    starts = create_local_df(
        loads.sparkSession, zip(timeline.days, timeline.starts), "date date, start long"
    )
    return within_day.join(F.broadcast(starts), "date").selectExpr(
        "load_id", "date", "start + position AS position"
    )


def fold_assignments(loads: DataFrame) -> DataFrame:
    """Return the position and fold of every training load for each split."""
    timeline = Timeline.of(loads)
    position = F.col("position")
    folds = {
        split: F.when(
            timeline.is_train(split),
            sum(
                (position >= start).cast("int") for start in timeline.fold_starts(split)
            ),
        )
        for split in SPLITS
    }
    largest_split = max(SPLITS, key=SPLITS.get)
    numbered = _chronological_positions(
        loads.filter(timeline.is_train(largest_split)), timeline
    ).withColumns(folds)
    per_split = numbered.unpivot(
        ["load_id", "date", "position"], list(SPLITS), "split", "fold"
    )
    return per_split.filter(F.isnotnull("fold")).select(
        "split", "load_id", "date", "position", "fold"
    )


def fold_columns(
    loads: DataFrame, timeline: Timeline, splits: Sequence[str]
) -> dict[str, Column]:
    """Return a fold number expression for each split, which is null for holdout loads.

    Only the few days on which a fold begins are sorted, to find each fold's first load. All other loads are assigned
    a fold by comparison with those boundaries, which avoids shuffling a wide feature table.
    """
    starts = sorted(
        {
            start
            for split in splits
            for start in timeline.fold_starts(split)
            if start < timeline.rows
        }
    )
    boundary_day_loads = loads.filter(
        F.col("date").isin([timeline.day_at(start) for start in starts])
    )
    boundary_rows = (
        _chronological_positions(boundary_day_loads, timeline)
        .filter(F.col("position").isin(starts))
        .collect()
    )
    day, load_id = F.col("date"), F.col("load_id")
    boundary_flags = {
        row.position: (
            (day > row.date) | ((day == row.date) & (load_id >= row.load_id))
        ).cast("int")
        for row in boundary_rows
    }
    return {
        split: F.when(
            timeline.is_train(split),
            sum(boundary_flags.get(start, 0) for start in timeline.fold_starts(split)),
        )
        for split in splits
    }
