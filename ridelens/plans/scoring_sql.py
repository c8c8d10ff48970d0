"""The scoring queries in DuckDB SQL, using joins on weights for the network and recursive CTEs for tree traversal."""

from ridelens.models.layers import INFINITY_SUBSTITUTE
from ridelens.models.network import EMBEDDING_FEATURES
from ridelens.operators.features import TRIP_FEATURES
from ridelens.plans.files_sql import NUMBERED_FOLDER_READINGS
from ridelens.plans.signals_sql import expand_template
from ridelens.plans.trips_sql import MERGED_TRIP_FEATURES, features, steps


def _layer_units_sql(model_name: str, layer: str) -> str:
    """Build SQL for the bias and weights of each output unit in a layer, with weights ordered by kernel tap and input unit."""
    return f"""(
        SELECT out_unit, max(weight) FILTER (in_unit = -1) AS bias,
               list(weight ORDER BY tap, in_unit) FILTER (in_unit >= 0) AS w
        FROM network_weights WHERE model_name = '{model_name}' AND layer = '{layer}' GROUP BY out_unit
    )"""


def _conv_window_sql(table: str) -> str:
    return f"""(
        SELECT bookingid, t, channels || lead(channels, 1) OVER later || lead(channels, 2) OVER later AS v FROM {table}
        WINDOW later AS (PARTITION BY bookingid ORDER BY t) QUALIFY lead(t, 2) OVER later IS NOT NULL
    )"""


def _embeddings_sql(model_name: str, table: str = "readings") -> str:
    relu_expr = "greatest(bias + list_dot_product(v, w), 0)"
    return f"""
    WITH series AS MATERIALIZED (
        SELECT bookingid, t, [if(isinf(c), sign(c) * {INFINITY_SUBSTITUTE}, c) FOR c IN channels] AS channels
        FROM ({steps(table)})
    ), blocks AS (
        SELECT bookingid, t // 5 AS block, out_unit, avg({relu_expr}) AS value
        FROM {_conv_window_sql("series")}, {_layer_units_sql(model_name, "b1")} WHERE t < 195 GROUP BY ALL
    ), pooled AS (
        SELECT bookingid, block AS t, list(value ORDER BY out_unit) AS channels FROM blocks GROUP BY ALL
    ), peaks AS (
        SELECT bookingid, out_unit AS place, max({relu_expr}) AS value
        FROM (SELECT bookingid, channels AS v FROM series), {_layer_units_sql(model_name, "a")} GROUP BY ALL
        UNION ALL
        SELECT bookingid, 8 + out_unit, max({relu_expr}) FROM {_conv_window_sql("pooled")}, {_layer_units_sql(model_name, "b2")} GROUP BY ALL
    )
    SELECT bookingid, list(1 / (1 + exp(-bias - list_dot_product(v, w))) ORDER BY out_unit) AS embedding
    FROM (SELECT bookingid, list(value ORDER BY place) AS v FROM peaks GROUP BY bookingid), {_layer_units_sql(model_name, "hidden")}
    GROUP BY bookingid"""


def _network_scores_sql(table: str = "readings") -> str:
    return f"""
    SELECT bookingid, 1 / (1 + exp(-bias - list_dot_product(embedding, w))) AS prediction
    FROM ({_embeddings_sql("network", table)}), {_layer_units_sql("network", "final")}"""


def _stack_features_sql(table: str = "readings") -> str:
    embedding_columns = ", ".join(
        f"embedding[{index}] AS {name}"
        for index, name in enumerate(EMBEDDING_FEATURES, start=1)
    )
    return f"""
    SELECT trips.*, {embedding_columns} FROM ({features(table)}) trips JOIN ({_embeddings_sql("stack", table)}) USING (bookingid)"""


def _forest_scores_sql(model_name: str, features_sql: str) -> str:
    return f"""
    WITH RECURSIVE inputs AS MATERIALIZED (
        SELECT bookingid, if(isfinite(value), value, 0) AS value,
               list_position((SELECT features FROM saved_models WHERE model_name = '{model_name}'), name) - 1 AS feature_no
        FROM ({features_sql}) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (bookingid))))
    ), nodes AS MATERIALIZED (
        SELECT * FROM forest_nodes WHERE model_name = '{model_name}'
    ), walk AS (
        SELECT bookingid, tree_no, node_no FROM (SELECT DISTINCT bookingid FROM inputs), nodes WHERE node_no = 0
        UNION ALL
        SELECT bookingid, tree_no, if(value <= threshold, left_no, right_no)
        FROM walk JOIN nodes USING (tree_no, node_no) JOIN inputs USING (bookingid, feature_no)
    )
    SELECT bookingid, avg(leaf_value) AS prediction
    FROM walk JOIN nodes USING (tree_no, node_no) WHERE feature_no = -1 GROUP BY bookingid"""


TRIP_EMBEDDINGS = _embeddings_sql("stack")
NETWORK_SCORES = _network_scores_sql()
STACK_FEATURES = _stack_features_sql()
FOREST_SCORES = _forest_scores_sql("forest", features())
STACK_SCORES = _forest_scores_sql("stack", STACK_FEATURES)

FOLDER_PREDICTIONS = f"""
WITH delivered AS MATERIALIZED ({NUMBERED_FOLDER_READINGS})
SELECT model_name, model_type, bookingid, prediction FROM saved_models JOIN (
    SELECT 'forest' AS model_name, * FROM ({_forest_scores_sql("forest", features("delivered"))})
    UNION ALL SELECT 'network', * FROM ({_network_scores_sql("delivered")})
    UNION ALL SELECT 'stack', * FROM ({_forest_scores_sql("stack", _stack_features_sql("delivered"))})
) USING (model_name)
"""

MERGED_FOREST_SCORES = f"""
SELECT bookingid, merged.prediction, earlier.prediction AS previous_prediction,
       bookingid IN (SELECT bookingid FROM late_readings) AS rescored
FROM ({_forest_scores_sql("forest", f"SELECT * EXCLUDE (merge_action) FROM ({MERGED_TRIP_FEATURES})")}) merged
LEFT JOIN ({FOREST_SCORES}) earlier USING (bookingid)
"""

PUBLISHED_EDITIONS = f"""
SELECT *, row_number() OVER (PARTITION BY edition ORDER BY bookingid) AS line_no FROM (
    SELECT edition, bookingid, score AS prediction FROM ({MERGED_FOREST_SCORES})
    UNPIVOT (score FOR edition IN (previous_prediction AS 'first', prediction AS 'latest'))
)
"""

_PERTURBED_TRIPS = f"""
SELECT case_no AS bookingid, {expand_template("if(feature = '@', typical_value, @) AS @", TRIP_FEATURES)}
FROM cases JOIN trips USING (bookingid)
"""

SCORE_REASONS = f"""
WITH trips AS MATERIALIZED ({features()}), cases AS MATERIALIZED (
    SELECT *, median(value) OVER (PARTITION BY feature) AS typical_value, row_number() OVER () AS case_no FROM (
        SELECT bookingid, feature, if(isfinite(given), given, 0) AS value
        FROM trips UNPIVOT INCLUDE NULLS (given FOR feature IN (COLUMNS(* EXCLUDE (bookingid))))
    )
)
SELECT cases.bookingid, feature, value, typical_value, own.prediction, own.prediction - varied.prediction AS effect
FROM cases JOIN ({_forest_scores_sql("forest", "FROM trips")}) own USING (bookingid)
JOIN ({_forest_scores_sql("forest", _PERTURBED_TRIPS)}) varied ON varied.bookingid = case_no
"""

LOADER_VERDICTS = """
WITH loaders(loader, tag) AS (VALUES ('rf', 'aggregation_v0'), ('cnn', 'cnn-v0'), ('cnn-rf-stack', 'cnn-rf-v0'))
SELECT model_name, loader, if(model_type = tag, 'ok', 'mismatched_tag') AS status FROM saved_models, loaders
UNION ALL
SELECT model_name, 'any',
       CASE WHEN model_type IS NULL THEN 'missing_tag' WHEN model_type IN (SELECT tag FROM loaders) THEN 'ok'
            ELSE 'unknown_tag' END
FROM saved_models
"""
