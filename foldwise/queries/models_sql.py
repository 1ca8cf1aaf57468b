"""DuckDB SQL equivalents of the stored-model scoring queries in `foldwise.queries.models`."""

from foldwise.layout import FEATURES
from foldwise.queries.inputs_sql import cells, cleaned_sql

PREDICT_LINEAR = f"""
    SELECT run_id, fold, referral_id,
           max(intercept) + sum(weight * (coalesce(value, fill) - center) / spread) AS margin,
           1 / (1 + exp(-margin)) AS score, (margin > 0)::INT AS prediction
    FROM linear_terms JOIN {cells(cleaned_sql("referrals"), "referral_id", FEATURES)} ON feature = column_name
    GROUP BY run_id, fold, referral_id"""

PREDICT_FOREST = f"""
    WITH RECURSIVE cell AS {cells(cleaned_sql("screenings"), "screening_id", FEATURES)},
    walk AS (
        SELECT screening_id, tree_no, node_no FROM screenings, forest_nodes WHERE node_no = 0
        UNION ALL
        SELECT walk.screening_id, tree_no, if(coalesce(value <= threshold, missing_left), left_no, right_no)
        FROM walk JOIN forest_nodes USING (tree_no, node_no)
        JOIN cell ON cell.screening_id = walk.screening_id AND column_name = feature)
    SELECT screening_id, avg(weight_1 / (weight_0 + weight_1)) AS score, (score > 0.5)::INT AS prediction
    FROM walk JOIN forest_nodes USING (tree_no, node_no) WHERE left_no = -1 GROUP BY screening_id"""
