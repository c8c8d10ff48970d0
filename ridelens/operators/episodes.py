"""Detect unsafe episodes within a trip, to distinguish an isolated event from consistently unsafe driving."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.operators.readings import clean_readings
from ridelens.operators.slicing import Slices
from ridelens.operators.top_scores import known_scores
from ridelens.schema import ROW_NO, ROW_SCORE, TRIP_ID
from ridelens.sources.storage import stage, staged

FLAGGED_SHARE = "trip_flagged_share"


def find_unsafe_episodes(
    readings: DataFrame, scores: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Return one row per maximal run of consecutive readings in a trip that all score above `threshold`.

    Scores are joined on `row_no`. An unscored reading ends an episode, but a time gap does not. Each
    episode has its number within the trip, row count, time span, maximum speed and peak score, plus the
    fraction of all the trip's readings that are flagged.
    """
    high_scores_df = (
        known_scores(scores)
        .filter(F.col(ROW_SCORE) > threshold)
        .select(ROW_NO, ROW_SCORE)
    )
    with staged(
        clean_readings(readings)
        .select(ROW_NO, TRIP_ID, "second", "speed")
        .join(high_scores_df, ROW_NO, "left")
    ) as joined_df:
        numbered_df = _add_position_and_stats(
            joined_df,
            ["second", ROW_NO],
            "place",
            {FLAGGED_SHARE: F.avg(F.isnotnull(ROW_SCORE).cast("int"))},
        )
        flagged_df = stage(numbered_df.dropna(subset=ROW_SCORE))
    # Gaps and islands: the count of preceding unflagged readings is constant within an episode and rises between them.
    episode_key = (F.col("place") - F.col("flagged_place")).alias("skipped")
    aggregates = {
        "reading_rows": F.count("*"),
        "second_min": F.min("second"),
        "second_max": F.max("second"),
        "speed_max": F.max("speed"),
        "peak_prob": F.max(ROW_SCORE),
        FLAGGED_SHARE: F.max(FLAGGED_SHARE),
    }
    grouped = _add_position_and_stats(
        flagged_df, ["place"], "flagged_place", {}
    ).groupBy(TRIP_ID, episode_key)
    episodes_df = stage(
        grouped.agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    return _add_position_and_stats(episodes_df, ["skipped"], "episode_no", {}).select(
        TRIP_ID, "episode_no", *aggregates
    )


def _add_position_and_stats(
    df: DataFrame,
    order_by: Sequence[str],
    position_col: str,
    stats: Mapping[str, Column],
) -> DataFrame:
    slices = Slices.plan(df, [TRIP_ID], order_by)
    return slices.finish(
        slices.annotate(slices.spread(df), stats, position=position_col)
    )
