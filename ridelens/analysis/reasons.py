"""Per-trip feature attribution for forest predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.numeric import finite_or_zero
from ridelens.models.forest import Forest
from ridelens.operators.features import unpivot_features
from ridelens.operators.ranking import median, compute_running_counts
from ridelens.schema import PREDICTION, TRIP_ID
from ridelens.sources.storage import stage


def explain_predictions(forest: Forest, trips: DataFrame) -> DataFrame:
    """Return one row per trip and model feature, with that feature's `effect` on the prediction.

    The effect is the original prediction minus the prediction with only that feature set to its `typical_value`,
    the exact median over all trips. Null and infinite inputs are treated as 0. Effects are not additive.
    """
    # Alias features by position to avoid a name collision when the trip id is itself a feature.
    aliases = {
        name: f"input_{i}" for i, name in enumerate(dict.fromkeys(forest.features))
    }
    forest = Forest(tuple(aliases[name] for name in forest.features), forest.nodes)
    scored_df = stage(
        forest.score(
            trips.select(
                TRIP_ID,
                *(finite_or_zero(name).alias(alias) for name, alias in aliases.items()),
            )
        )
    )
    ranked_df = compute_running_counts(
        unpivot_features(scored_df, list(aliases.values())),
        "feature",
        "value",
        {"trips": F.lit(True)},
    )
    medians = dict(ranked_df.groupBy("feature").agg(median("value", "trips")).collect())

    feature_structs, ablated_cols = [], {}
    for name, alias in aliases.items():
        baseline = F.lit(medians.get(alias, 0.0))
        feature_structs.append(
            F.struct(
                F.lit(name).alias("feature"),
                F.col(alias).alias("value"),
                baseline.alias("typical_value"),
            )
        )
        ablated_cols[alias] = F.when(F.col("feature") == name, baseline).otherwise(
            F.col(alias)
        )
    ablated_df = forest.score(
        scored_df.select("*", F.inline(F.array(*feature_structs))).withColumns(
            ablated_cols
        ),
        "without",
    )
    effect = (F.col(PREDICTION) - F.col("without")).alias("effect")
    return ablated_df.select(
        TRIP_ID, "feature", "value", "typical_value", PREDICTION, effect
    )
