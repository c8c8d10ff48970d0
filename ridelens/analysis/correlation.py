"""Pairwise Pearson correlations, each computed over the rows where both values are finite."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.numeric import is_finite
from ridelens.operators.features import PROFILE_SIGNALS, PROFILE_STATS
from ridelens.schema import LABEL, TRIP_ID
from ridelens.sources.tables import create_literal_table

# A standard deviation below this threshold is floating-point noise, so the column is treated as constant.
MIN_STDDEV = 1e-9


def pairwise_correlations(
    df: DataFrame, column_pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute `covariance` and `correlation` for each distinct pair (`column_a`, `column_b`).

    `pairs` counts the rows where both values are finite. All pairs are computed in a single pass, and each
    task shuffles only a few partial aggregates per pair.
    """
    columns = sorted({name for pair in column_pairs for name in pair})
    pair_indices = {
        pair: tuple(sorted(map(columns.index, pair))) for pair in column_pairs
    }
    index_structs_sql = ", ".join(
        f"named_struct('i', {i}, 'j', {j})"
        for i, j in sorted(set(pair_indices.values()))
    )
    # The always-true condition makes codegen build the array once per row instead of once per pair.
    index_pairs = F.when(F.size("values") > 0, F.expr(f"array({index_structs_sql})"))
    exploded_df = df.select(
        F.array(*columns).cast("array<double>").alias("values")
    ).select("values", F.inline(index_pairs))
    finite_df = exploded_df.selectExpr(
        "i", "j", "values[i] AS a", "values[j] AS b"
    ).filter(is_finite("a") & is_finite("b"))

    covariance = F.covar_samp("a", "b")
    stddev_a = F.stddev_samp("a")
    stddev_b = F.stddev_samp("b")
    pearson = F.greatest(
        F.lit(-1.0), F.least(F.lit(1.0), covariance / (stddev_a * stddev_b))
    )
    stats_df = finite_df.groupBy("i", "j").agg(
        F.count("*").alias("pairs"),
        covariance.alias("covariance"),
        F.when(F.least(stddev_a, stddev_b) >= MIN_STDDEV, pearson).alias("correlation"),
    )
    rows = [(*pair, *indices) for pair, indices in pair_indices.items()]
    pairs_df = create_literal_table(
        df.sparkSession, rows, "column_a string, column_b string, i int, j int"
    )
    return (
        pairs_df.join(F.broadcast(stats_df), ["i", "j"], "left")
        .drop("i", "j")
        .fillna({"pairs": 0})
    )


def correlation_matrices(
    labelled_profiles: DataFrame, include_key: bool = False
) -> DataFrame:
    """Compute a correlation matrix of the signals and label for each trip statistic (mean, max, standard deviation).

    `include_key` adds the trip id as a variable to check for leakage through ids.
    """
    variables = [*([TRIP_ID] if include_key else []), *PROFILE_SIGNALS, LABEL]
    return _correlate_per_statistic(
        labelled_profiles, [(a, b) for a in variables for b in variables]
    )


def label_correlations(labelled_profiles: DataFrame) -> DataFrame:
    """Correlate each signal's per-trip mean, max and standard deviation with the unsafe label."""
    correlations_df = _correlate_per_statistic(
        labelled_profiles, [(signal, LABEL) for signal in PROFILE_SIGNALS]
    )
    return correlations_df.drop("feature_b").withColumnRenamed("feature_a", "feature")


def _correlate_per_statistic(
    profiles: DataFrame, variable_pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    def column_name(variable: str, stat: str) -> str:
        return f"{variable}_{stat}" if variable in PROFILE_SIGNALS else variable

    rows = [
        (stat, a, b, column_name(a, stat), column_name(b, stat))
        for stat in PROFILE_STATS
        for a, b in variable_pairs
    ]
    schema = "stat string, feature_a string, feature_b string, column_a string, column_b string"
    correlations_df = pairwise_correlations(profiles, [row[-2:] for row in rows])
    joined_df = correlations_df.join(
        F.broadcast(create_literal_table(profiles.sparkSession, rows, schema)),
        ["column_a", "column_b"],
    )
    return joined_df.select("stat", "feature_a", "feature_b", "pairs", "correlation")
