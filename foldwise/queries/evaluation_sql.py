"""DuckDB reference queries that compute the exact expected results for `foldwise.queries.evaluation`."""

from foldwise.queries.inputs_sql import expand_template, finite_or_null, metrics

_METRICS = ("f1", "recall", "precision", "accuracy", "roc_auc")
_METRIC_DISPLAY_NAMES = """(VALUES ('recall', 'Recall', 1), ('precision', 'Precision', 2), ('f1', 'F1 Score', 3),
    ('roc_auc', 'ROC AUC', 4), ('accuracy', 'Accuracy', 5)) display(metric, shown, metric_no)"""
_SCORES = """(
    SELECT DISTINCT run_id, fold, screening_id, label, score, prediction FROM fold_scores
    WHERE isfinite(score) AND label IN (0, 1) AND prediction IN (0, 1))"""
FOLD_METRICS = metrics(_SCORES, "run_id, fold")
_THRESHOLD_COUNTS = f"""(
    SELECT run_id, fold, score AS threshold,
           sum(sum(label)) OVER highest_first::BIGINT AS tp, sum(sum(1 - label)) OVER highest_first::BIGINT AS fp
    FROM {_SCORES} GROUP BY run_id, fold, score WINDOW highest_first AS (PARTITION BY run_id, fold ORDER BY score DESC)
    UNION ALL SELECT DISTINCT run_id, fold, NULL, 0, 0 FROM {_SCORES})"""
_CURVE_POINTS = f"""(
    SELECT *, row_number() OVER along - 1 AS point_no,
           nullif(max(tp) OVER whole, 0) AS positives, nullif(max(fp) OVER whole, 0) AS negatives,
           lag(tp) OVER along AS tp_before, lag(fp) OVER along AS fp_before,
           lead(tp) OVER along AS tp_after, lead(fp) OVER along AS fp_after
    FROM {_THRESHOLD_COUNTS}
    WINDOW whole AS (PARTITION BY run_id, fold), along AS (PARTITION BY run_id, fold ORDER BY tp + fp))"""

CONFUSION_MATRIX = f"""
    SELECT run_id, fold, actual, predicted, count(*) FILTER (label = actual AND prediction = predicted) AS n,
           100 * n / nullif(count(*) FILTER (label = actual), 0) AS percent
    FROM {_SCORES}, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cell(actual, predicted)
    GROUP BY run_id, fold, actual, predicted"""

CONFUSION_ACROSS_FOLDS = f"""
    SELECT run_id, actual, predicted, avg(n) AS mean_count, avg(percent) AS fold_mean_percent,
           100 * sum(n) / nullif(sum(sum(n)) OVER (PARTITION BY run_id, actual), 0) AS pooled_percent
    FROM ({CONFUSION_MATRIX}) GROUP BY run_id, actual, predicted"""

BINARY_METRICS = f"""
    SELECT run_id, fold, n, accuracy, "precision", recall, f1, specificity,
           row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, fold) = 1 AS is_best_fold
    FROM {FOLD_METRICS}"""

CLASSIFICATION_REPORT = f"""
    WITH per_class AS (
        SELECT run_id, fold, class::VARCHAR AS entry, count(*) FILTER (label = class AND prediction = class) AS hits,
               count(*) FILTER (label = class) AS support, count(*) FILTER (prediction = class) AS called,
               coalesce(hits / nullif(called, 0), 0) AS p, coalesce(hits / nullif(support, 0), 0) AS r,
               coalesce(2 * hits / nullif(support + called, 0), 0) AS f, avg((label = prediction)::INT) AS accuracy
        FROM {_SCORES}, range(2) classes(class) GROUP BY run_id, fold, class)
    SELECT run_id, fold, entry, p AS "precision", r AS recall, f AS f1, support, accuracy FROM per_class
    UNION ALL
    SELECT run_id, fold, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT, max(accuracy)
    FROM per_class GROUP BY run_id, fold
    UNION ALL
    SELECT run_id, fold, 'weighted avg', {expand_template("sum(# * support) / sum(support)", "prf")}, sum(support)::BIGINT,
           max(accuracy)
    FROM per_class GROUP BY run_id, fold"""

ROC_AUC = f"SELECT run_id, fold, n_positive, n_negative, roc_auc FROM {FOLD_METRICS}"

_METRIC_SUMMARY_TEMPLATE = """
    SELECT run_id, '#' AS metric, count("#") AS n_folds, avg("#") AS mean, stddev_pop("#") AS std
    FROM folds GROUP BY run_id"""
FOLD_SUMMARY = f"WITH folds AS {FOLD_METRICS} {expand_template(_METRIC_SUMMARY_TEMPLATE, (*_METRICS, 'specificity'), ' UNION ALL ')}"

ROC_CURVE = f"""
    SELECT run_id, fold, row_number() OVER (PARTITION BY run_id, fold ORDER BY tp + fp) - 1 AS point_no, threshold,
           fp / negatives AS fpr, tp / positives AS tpr
    FROM {_CURVE_POINTS} curve
    WHERE curve.point_no <= 1 OR tp_after IS NULL OR 2 * tp != tp_before + tp_after OR 2 * fp != fp_before + fp_after"""

INTERPOLATE_ROC = f"""
    SELECT run_id, fold, i::INT AS point_no, i / 99 AS fpr,
           max(if(fp = fp_before, tp,
                  tp_before + (tp - tp_before) * (i * negatives / 99 - fp_before) / (fp - fp_before))
               / positives) AS tpr
    FROM {_CURVE_POINTS}, range(100) grid(i)
    WHERE positives > 0 AND i * negatives BETWEEN 99 * fp_before AND 99 * fp GROUP BY run_id, fold, i"""

MEAN_ROC = f"""
    SELECT run_id, point_no, fpr, count(*) AS n_folds, avg(tpr) AS mean_tpr, stddev_pop(tpr) AS std_tpr,
           if(point_no = 0, 0, mean_tpr) AS pinned_mean_tpr
    FROM ({INTERPOLATE_ROC}) GROUP BY run_id, point_no, fpr"""

PR_CURVE = f"""
    SELECT run_id, fold, point_no, threshold, if(point_no = 0, 1, tp / (tp + fp)) AS "precision",
           tp / positives AS recall
    FROM {_CURVE_POINTS} WHERE positives > 0"""

PR_AREAS = f"""
    WITH steps AS (
        SELECT run_id, fold, "precision" AS p, lag("precision") OVER along AS p_before,
               recall - lag(recall) OVER along AS rise
        FROM ({PR_CURVE}) WINDOW along AS (PARTITION BY run_id, fold ORDER BY point_no))
    SELECT run_id, fold, sum(rise * p) AS average_precision, sum(rise * (p + p_before) / 2) AS pr_auc, no_skill_rate
    FROM (SELECT DISTINCT run_id, fold, avg(label) OVER (PARTITION BY run_id) AS no_skill_rate FROM {_SCORES})
    LEFT JOIN steps USING (run_id, fold) GROUP BY ALL"""

SITE_METRICS = f"""
    SELECT run_id, site_id, n, n_positive, recall, "precision", roc_auc
    FROM {metrics(f"{_SCORES} LEFT JOIN screenings USING (screening_id)", "run_id, site_id")}"""

SCORES_WITH_FEATURES = f"""
    SELECT screening_id, run_id, fold,
           CASE WHEN run_id IS NULL THEN 'screenings' WHEN is_known THEN 'both' ELSE 'scores' END AS found_in,
           {finite_or_null("score")} AS score, prediction, nullif(glucose, 0)::DOUBLE AS glucose, outcome
    FROM (SELECT DISTINCT run_id, fold, screening_id, score, prediction FROM fold_scores)
    FULL JOIN (SELECT *, true AS is_known FROM screenings) USING (screening_id)"""

_MEAN_STD_TEMPLATE = f"""
    if(count({finite_or_null("test_#")}) = count(*), avg({finite_or_null("test_#")}), NULL) AS #_mean,
    if(count({finite_or_null("test_#")}) = count(*), stddev_pop({finite_or_null("test_#")}), NULL) AS #_std"""
_CANDIDATES = f"""(
    SELECT search_id, outer_fold, candidate_no, min(model) AS model, min(params) AS params,
           count(*) AS n_inner_folds, {expand_template(_MEAN_STD_TEMPLATE, _METRICS)}
    FROM (SELECT DISTINCT * FROM search_trials) GROUP BY ALL)"""

SEARCH_LEADERBOARD = f"""
    SELECT search_id, outer_fold,
           row_number() OVER (
               PARTITION BY search_id, outer_fold ORDER BY round(f1_mean, 9) DESC NULLS LAST, candidate_no
           )::INT AS place,
           candidate_no, params, n_inner_folds, {expand_template("#_mean, #_std", ("f1", "recall", "precision"))}
    FROM {_CANDIDATES} QUALIFY place <= 5"""

BEST_PARAMS = f"""
    SELECT search_id, outer_fold, refit, candidate_no, model, params,
           accuracy_mean, precision_mean, recall_mean, f1_mean, roc_auc_mean
    FROM {_CANDIDATES}, (VALUES ('recall', 1), ('f1', 2), ('roc_auc', 3)) refits(refit, refit_no)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY search_id, outer_fold, refit
        ORDER BY round([recall_mean, f1_mean, roc_auc_mean][refit_no], 9) DESC NULLS LAST, candidate_no)"""

EVALUATION_REPORT = f"""
    SELECT run_id, shown AS metric,
           CASE model WHEN 'LogisticRegression' THEN 'Logistic Regression' WHEN 'SVC' THEN 'SVM'
                WHEN 'KNN' THEN 'K-Nearest Neighbors' WHEN 'RandomForest' THEN 'Random Forest' ELSE model END AS model,
           n_folds, mean, std
    FROM ({FOLD_SUMMARY}) JOIN {_METRIC_DISPLAY_NAMES} USING (metric) LEFT JOIN cv_runs USING (run_id)"""

EXPORT_METRIC_SUMMARIES = f"""
    SELECT run_id, nullif(model, '') AS model, {expand_template('avg("#") AS #_mean, stddev_pop("#") AS #_std', _METRICS)}
    FROM {FOLD_METRICS} LEFT JOIN cv_runs USING (run_id) GROUP BY ALL"""

_UNPIVOT_METRIC_TEMPLATE = f"""
    SELECT summary_id, study_id, model, '#' AS metric, {finite_or_null("#_mean")} AS mean, {finite_or_null("#_std")} AS std
    FROM metric_summaries"""
COMPARE_METRIC_SUMMARIES = f"""
    SELECT summary_id, shown AS metric, metric_no, study_id,
           CASE model WHEN 'RandomForest_CV' THEN 'Random Forest' WHEN 'LogisticRegression' THEN 'Logistic Regression'
                ELSE model END AS model,
           mean, std
    FROM ({expand_template(_UNPIVOT_METRIC_TEMPLATE, _METRICS, " UNION ALL ")}) JOIN {_METRIC_DISPLAY_NAMES} USING (metric)"""
