"""DuckDB SQL equivalents of the non-iterative queries in `foldwise.queries.preprocessing`."""

from foldwise.layout import FEATURES
from foldwise.queries.inputs_sql import (
    cells,
    cleaned_sql,
    expand_template,
    labeled_sql,
    ordered_folds_sql,
)
from foldwise.queries.neighbors_sql import nan_euclidean_distances_sql


def _knn_impute_sql(relation: str, id_column: str) -> str:
    neighbor_mean_template = "list_avg((list(# ORDER BY round(distance, 9), subject_id) FILTER (# IS NOT NULL))[1:5]) AS #"
    return f"""(
        SELECT own.{id_column}, {expand_template("coalesce(own.#, donors.#, means.#, 0) AS #")}
        FROM {relation} own
        LEFT JOIN (SELECT query_id, {expand_template(neighbor_mean_template)} FROM {nan_euclidean_distances_sql(relation, id_column)} GROUP BY query_id) donors
            ON query_id = own.{id_column},
        (SELECT {expand_template("avg(#) AS #")} FROM {labeled_sql("cohort")}) means)"""


def _imputation_audit_sql(dataset: str, relation: str, id_column: str) -> str:
    return f"""
        SELECT '{dataset}' AS dataset, column_name AS feature, count(*) AS n_rows,
               count(*) - count(given.value) AS missing_before, count(*) - count(filled.value) AS missing_after,
               avg(given.value) AS mean_before, avg(filled.value) AS mean_after
        FROM {cells(relation, id_column, FEATURES)} given
        JOIN {cells(_knn_impute_sql(relation, id_column), id_column, FEATURES)} filled
            USING ({id_column}, column_name)
        GROUP BY column_name"""


IMPUTE_MEDIAN = f"""
    SELECT referral_id, {expand_template("coalesce(own.#, medians.#, 0) AS #")}
    FROM {cleaned_sql("referrals")} own, (SELECT {expand_template("median(#) AS #")} FROM {labeled_sql("screenings")}) medians"""

IMPUTE_KNN = f"SELECT * FROM {_knn_impute_sql(cleaned_sql('referrals'), 'referral_id')}"

IMPUTATION_AUDIT = f"""
    {_imputation_audit_sql("train", labeled_sql("cohort"), "subject_id")}
    UNION ALL {_imputation_audit_sql("new", cleaned_sql("referrals"), "referral_id")}"""

STANDARDIZE = f"""
    SELECT screening_id, {expand_template("(# - #_mean) / #_std AS #")}
    FROM {cleaned_sql("screenings")},
         (SELECT {expand_template("avg(#) AS #_mean, if(min(#) < max(#), stddev_pop(#), 1) AS #_std")} FROM {labeled_sql("cohort")})"""

FOLD_PREPROCESSING = f"""
    WITH cell AS (
        SELECT tested::INT AS fold, column_name AS feature, value, fold != tested AS is_train
        FROM {cells(ordered_folds_sql("screenings", "screening_id"), "fold", FEATURES)}, range(1, 6) folds(tested)),
    fills AS (SELECT fold, feature, coalesce(median(value), 0) AS fill FROM cell WHERE is_train GROUP BY ALL),
    filled AS (SELECT *, coalesce(value, fill) AS x FROM cell LEFT JOIN fills USING (fold, feature))
    SELECT fold, feature, count(*) FILTER (is_train) AS n_train, count(*) FILTER (NOT is_train) AS n_test, fill,
           avg(x) FILTER (is_train) AS center,
           if(count(DISTINCT x) FILTER (is_train) = 1, 1, stddev_pop(x) FILTER (is_train)) AS spread,
           (avg(x) FILTER (NOT is_train) - center) / spread AS test_mean
    FROM filled GROUP BY fold, feature, fill"""
