"""DuckDB SQL equivalents of the closed-form queries in `foldwise.queries.explanations`."""

from foldwise.layout import FEATURES
from foldwise.queries.inputs_sql import cells, cleaned_sql


def _rank_sql(rank_expr: str, partition_clause: str = "PARTITION BY run_id") -> str:
    return f"row_number() OVER ({partition_clause} ORDER BY round({rank_expr}, 9) DESC, feature)::INT"


LINEAR_SHAP = f"""
    WITH scaled AS (
        SELECT run_id, fold, screening_id, feature, weight, intercept, (coalesce(value, fill) - center) / spread AS z
        FROM (SELECT DISTINCT run_id, fold, screening_id FROM fold_scores)
        JOIN linear_terms USING (run_id, fold)
        JOIN {cells(cleaned_sql("screenings"), "screening_id", FEATURES)} USING (screening_id)
        WHERE feature = column_name),
    centred AS (SELECT *, avg(z) OVER (PARTITION BY run_id, fold, feature) AS mean_z FROM scaled)
    SELECT run_id, fold, screening_id, feature, z, weight * (z - mean_z) AS phi,
           intercept + sum(weight * mean_z) OVER (PARTITION BY run_id, fold, screening_id) AS base_value
    FROM centred"""

SHAP_IMPORTANCE = f"""
    WITH folds AS (SELECT run_id, feature, fold, avg(abs(phi)) AS size, count(*) AS n FROM ({LINEAR_SHAP}) GROUP BY ALL)
    SELECT *, {_rank_sql("fold_mean_abs")} AS fold_rank, {_rank_sql("pooled_mean_abs")} AS pooled_rank
    FROM (SELECT run_id, feature, avg(size) AS fold_mean_abs, sum(size * n) / sum(n) AS pooled_mean_abs
          FROM folds GROUP BY ALL)"""

TOP_FEATURES = f"""
    SELECT run_id, fold_rank AS feature_rank, feature, fold_mean_abs FROM ({SHAP_IMPORTANCE}) WHERE fold_rank <= 3"""

# Apply the Shapley value definition directly, enumerating all subsets of the split features on each root-to-leaf path.
TREE_SHAP = f"""
    WITH RECURSIVE cell AS {cells(cleaned_sql("cohort"), "subject_id", FEATURES)},
    nodes AS (
        SELECT *, weight_0 + weight_1 AS w, weight_1 / w / count_if(node_no = 0) OVER () AS worth FROM forest_nodes),
    edges AS (
        SELECT tree_no, p.node_no AS parent, c.node_no AS child, p.feature, p.threshold, p.missing_left,
               c.node_no = p.left_no AS is_left, c.w / p.w AS share
        FROM nodes p JOIN nodes c USING (tree_no) WHERE c.node_no IN (p.left_no, p.right_no)),
    paths AS (
        SELECT tree_no, node_no AS leaf, worth, node_no AS child FROM nodes WHERE left_no = -1
        UNION ALL
        SELECT tree_no, leaf, worth, parent FROM paths JOIN edges USING (tree_no, child)),
    factors AS (
        SELECT subject_id, tree_no, leaf, worth, feature, product(share) AS cover,
               bool_and(coalesce(value <= threshold, missing_left) = is_left)::INT AS passes
        FROM paths JOIN edges USING (tree_no, child) JOIN cell ON column_name = feature GROUP BY ALL),
    games AS (
        SELECT worth, players, len(players) AS n, list(subject_id) AS subjects, row_number() OVER () AS game
        FROM (SELECT subject_id, worth, list_sort(list(struct_pack(feature, cover, passes))) AS players
              FROM factors GROUP BY subject_id, tree_no, leaf, worth)
        GROUP BY worth, players),
    terms AS (
        SELECT game, worth, n, player, (known >> no) & 1 AS is_in, bit_count(known) - is_in AS size,
               product(if(is_in = 1, player.passes, player.cover)) OVER (PARTITION BY game, known) AS reached
        FROM (SELECT *, unnest(range(1 << n)) AS known
              FROM (SELECT game, worth, n, unnest(players) AS player, unnest(range(n)) AS no FROM games))),
    shares AS (
        SELECT game, player.feature AS feature,
               sum(worth * reached * (2 * is_in - 1) * gamma(size + 1) * gamma(n - size) / gamma(n + 1)) AS phi
        FROM terms GROUP BY ALL),
    explained AS (
        SELECT subject_id, feature, value, coalesce(phi, 0) AS phi,
               avg(abs(coalesce(phi, 0))) OVER (PARTITION BY feature) AS size
        FROM (SELECT subject_id, column_name AS feature, value FROM cell)
        LEFT JOIN (SELECT subject_id, feature, sum(phi) AS phi
                   FROM shares JOIN (SELECT game, unnest(subjects) AS subject_id FROM games) USING (game) GROUP BY ALL)
        USING (subject_id, feature))
    SELECT * EXCLUDE size, (SELECT sum(worth) FROM nodes WHERE node_no = 0) AS base_value,
           dense_rank() OVER (ORDER BY round(size, 9) DESC, feature)::INT AS feature_rank
    FROM explained"""

COEF_IMPORTANCE = f"""
    SELECT *, {_rank_sql("mean_abs")} AS abs_rank, {_rank_sql("abs(mean_signed)")} AS signed_rank
    FROM (SELECT run_id, feature, avg(abs(weight)) AS mean_abs, stddev_pop(abs(weight)) AS std_abs,
                 avg(weight) AS mean_signed
          FROM linear_terms GROUP BY ALL)"""

IMPURITY_IMPORTANCE = f"""
    WITH nodes AS (
        SELECT *, weight_0 + weight_1 AS w, w * (1 - pow(weight_0 / w, 2) - pow(weight_1 / w, 2)) AS impurity
        FROM forest_nodes),
    splits AS (
        SELECT p.tree_no, p.feature, p.impurity - l.impurity - r.impurity AS gain,
               sum(gain) OVER (PARTITION BY p.tree_no) AS tree_gain
        FROM nodes p JOIN nodes l ON (l.tree_no, l.node_no) = (p.tree_no, p.left_no)
        JOIN nodes r ON (r.tree_no, r.node_no) = (p.tree_no, p.right_no))
    SELECT *, {_rank_sql("importance", "")} AS importance_rank
    FROM (SELECT feature, count(gain) AS n_splits,
                 coalesce(sum(gain / tree_gain) FILTER (tree_gain > 0)
                          / (SELECT count(DISTINCT tree_no) FROM splits WHERE tree_gain > 0), 0) AS importance
          FROM (SELECT unnest({list(FEATURES)}) AS feature) LEFT JOIN splits USING (feature) GROUP BY feature)"""
