"""DuckDB SQL equivalents of the exact queries in `foldwise.queries.neighbors`, using brute-force pairwise search."""

from foldwise.queries.inputs_sql import (
    cleaned_sql,
    expand_template,
    labeled_sql,
    metrics,
    ordered_folds_sql,
    standardized,
)

_METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")
_COHORT_AND_REFERRALS = f"""(
    SELECT 0 AS fit, true AS is_train, subject_id AS id, outcome, {expand_template("#")} FROM {labeled_sql("cohort")}
    UNION ALL SELECT 0, false, referral_id, outcome, {expand_template("#")} FROM {cleaned_sql("referrals")})"""
_COHORT_FOLDS = f"""(
    SELECT fit, fold != fit AS is_train, subject_id AS id, outcome, {expand_template("#")}
    FROM {ordered_folds_sql("cohort", "subject_id")}, range(1, 6) fits(fit))"""


def nan_euclidean_distances_sql(query_relation: str, id_column: str) -> str:
    """Compute NaN-Euclidean distances between query rows and labeled cohort rows that share a non-null feature."""
    return f"""(
        SELECT q.{id_column} AS query_id, t.*, list_count([{expand_template("q.# - t.#")}])::INT AS n_shared,
               sqrt(8 / n_shared * list_sum([{expand_template("pow(q.# - t.#, 2)")}])) AS distance
        FROM {query_relation} q, {labeled_sql("cohort")} t WHERE n_shared > 0)"""


def _neighbors_sql(relation: str, k: int) -> str:
    return f"""(
        WITH prepared AS {standardized(relation)},
        pairs AS (
            SELECT fit, q.id AS query_id, q.outcome AS label, metric, t.id AS subject_id, t.outcome AS vote,
                   if(metric = 'euclidean', sqrt({expand_template("pow(q.# - t.#, 2)", separator=" + ")}),
                      {expand_template("abs(q.# - t.#)", separator=" + ")}) AS distance
            FROM prepared q JOIN prepared t USING (fit), (VALUES ('euclidean'), ('manhattan')) metrics(metric)
            WHERE t.is_train AND NOT q.is_train)
        SELECT *, row_number() OVER nearest_first::INT AS neighbor_rank,
               min(round(distance, 9)) OVER nearest_first AS nearest
        FROM pairs WINDOW nearest_first AS (PARTITION BY fit, query_id, metric ORDER BY round(distance, 9), subject_id)
        QUALIFY neighbor_rank <= {k})"""


def _votes_sql(relation: str, k_values: list[int]) -> str:
    return f"""(
        SELECT fit, query_id, label, metric, k, weights, round(sum(say * vote) / sum(say), 9) AS score,
               (score > 0.5)::INT AS prediction
        FROM (SELECT *, CASE WHEN weights = 'uniform' THEN 1
                             WHEN nearest = 0 THEN (round(distance, 9) = 0)::INT
                             ELSE 1 / round(distance, 9) END AS say
              FROM {_neighbors_sql(relation, max(k_values))}, (SELECT unnest({k_values}) AS k),
                   (VALUES ('uniform'), ('distance')) kinds(weights)
              WHERE neighbor_rank <= k)
        GROUP BY fit, query_id, label, metric, k, weights)"""


_K_VALUES = [3, 5, 7, 9, 11, 15, 21]

KNN_JOIN = f"""
    SELECT query_id AS referral_id, metric, neighbor_rank, subject_id, distance
    FROM {_neighbors_sql(_COHORT_AND_REFERRALS, 5)}"""

KNN_JOIN_MISSING = f"""
    SELECT query_id AS referral_id,
           row_number() OVER (PARTITION BY query_id ORDER BY round(distance, 9), subject_id)::INT AS neighbor_rank,
           subject_id, n_shared, distance
    FROM {nan_euclidean_distances_sql(cleaned_sql("referrals"), "referral_id")} QUALIFY neighbor_rank <= 5"""

KNN_CLASSIFY = f"""
    SELECT query_id AS referral_id, metric, weights, score, prediction FROM {_votes_sql(_COHORT_AND_REFERRALS, [15])}"""

KNN_GRID_SEARCH = f"""
    SELECT row_number() OVER (ORDER BY metric, k, weights DESC)::INT - 1 AS candidate_no, metric, k, weights,
           {expand_template('avg("#") AS #_mean, stddev_pop("#") AS #_std', _METRICS)}
    FROM {metrics(_votes_sql(_COHORT_FOLDS, _K_VALUES), "fit, metric, k, weights")} GROUP BY metric, k, weights"""

KNN_HOLDOUT_EVALUATE = f"""
    WITH winner AS (SELECT * FROM ({KNN_GRID_SEARCH}) ORDER BY round(f1_mean, 9) DESC, candidate_no LIMIT 1),
    tested AS (SELECT * FROM {_votes_sql(_COHORT_AND_REFERRALS, _K_VALUES)} WHERE label IS NOT NULL)
    SELECT metric, k, weights, f1_mean AS cv_f1, tp, fp, fn, tn, {expand_template('"#"', _METRICS)}
    FROM winner JOIN {metrics("tested", "metric, k, weights")} USING (metric, k, weights)"""
