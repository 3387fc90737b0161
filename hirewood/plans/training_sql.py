"""DuckDB SQL equivalent of the only deterministic `training` plan."""

from hirewood.plans.features_sql import REQUEST_VECTOR, SERVING_FEATURES

_MAX_DEPTH = 5


def _weighted_impurity(count0: str, count1: str) -> str:
    """Build SQL for the Gini impurity of a node with these class counts, times its total weight."""
    w0 = f"(({count0}) * weight0)"
    w1 = f"(({count1}) * weight1)"
    return f"({w0} + {w1} - ({w0} ** 2 + {w1} ** 2) / ({w0} + {w1}))"


def _tree_level_ctes(depth: int) -> str:
    """Build the CTEs that derive `nodes<depth>` and the next level's rows from `rows<depth>`."""
    return f"""
sides{depth} AS (
    SELECT node_no, feature_index, threshold,
        sum(sum(1 - label)) OVER so_far AS left0, sum(sum(label)) OVER so_far AS left1,
        sum(sum(1 - label)) OVER whole AS all0, sum(sum(label)) OVER whole AS all1
    FROM (SELECT node_no, label, generate_subscripts(features, 1) - 1 AS feature_index,
        unnest(features) AS threshold FROM rows{depth} WHERE {depth} < {_MAX_DEPTH})
    GROUP BY node_no, feature_index, threshold
    WINDOW whole AS (PARTITION BY node_no, feature_index),
        so_far AS (PARTITION BY node_no, feature_index ORDER BY threshold)),
gains{depth} AS (
    SELECT *, ({_weighted_impurity("all0", "all1")} - {_weighted_impurity("left0", "left1")}
        - {_weighted_impurity("all0 - left0", "all1 - left1")}) / (all0 * weight0 + all1 * weight1) AS gain
    FROM sides{depth}, weights WHERE left0 + left1 < all0 + all1),
ties{depth} AS (
    SELECT *, max(gain) OVER (PARTITION BY node_no) AS best FROM gains{depth}
    QUALIFY best > 1e-9 AND gain >= best - 1e-12),
splits{depth} AS MATERIALIZED (
    SELECT DISTINCT ON (node_no) node_no, feature_index::INT AS feature_index, threshold
    FROM ties{depth} ORDER BY ALL),
nodes{depth} AS (
    SELECT node_no, {depth} AS node_depth, feature_index, threshold,
        count(*) FILTER (label = 0) AS unemployed_rows, count(*) FILTER (label = 1) AS employed_rows
    FROM rows{depth} LEFT JOIN splits{depth} USING (node_no) GROUP BY ALL),
rows{depth + 1} AS MATERIALIZED (
    SELECT 2 * node_no + (features[feature_index + 1] > threshold)::INT AS node_no, features, label
    FROM rows{depth} JOIN splits{depth} USING (node_no))"""


REPRODUCIBLE_TREE = f"""
WITH rows0 AS MATERIALIZED (
    SELECT 1 AS node_no, {REQUEST_VECTOR} AS features, label FROM ({SERVING_FEATURES})),
weights AS (
    SELECT count(*) / (2 * greatest(sum(1 - label), 1)) AS weight0,
        count(*) / (2 * greatest(sum(label), 1)) AS weight1
    FROM rows0),
{",".join(map(_tree_level_ctes, range(_MAX_DEPTH + 1)))}
{" UNION ALL ".join(f"SELECT * FROM nodes{depth}" for depth in range(_MAX_DEPTH + 1))}"""
