"""Platt scaling (Platt 1999): fit a sigmoid that maps out-of-fold margins to probabilities."""

from collections.abc import Sequence
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, struct

from foldwise.limits import BROADCAST_ROWS
from foldwise.models.linear import LinearModel
from foldwise.models.newton import OptimizationProblem, minimize
from foldwise.operators.blocks import Blocks
from foldwise.operators.fits import with_fit
from foldwise.runtime import materialize
from foldwise.sources.tables import create_small_df

_CALIBRATION_SCHEMA = (
    "n_positive bigint, n_negative bigint, slope double, intercept double, loss double"
)


def _compute_smoothed_targets(n_negative: int, n_positive: int) -> tuple[float, float]:
    """Return the target probability for each label. Smoothing away from 0 and 1 keeps the slope finite."""
    return 1 / (n_negative + 2), (n_positive + 1) / (n_positive + 2)


def _fit_constant_sigmoid(
    n_negative: int, n_positive: int
) -> tuple[float, float, float]:
    """Return the slope, intercept and loss for a group with constant margins or constant labels."""
    rate = np.average(
        _compute_smoothed_targets(n_negative, n_positive),
        weights=(n_negative, n_positive),
    )
    return (
        0.0,
        np.log(rate / (1 - rate)),
        -rate * np.log(rate) - (1 - rate) * np.log1p(-rate),
    )


def _fit_sigmoids(
    margins_df: DataFrame, groups: Sequence, key_type: str
) -> list[tuple]:
    """Fit the sigmoids for a bounded batch of groups together, using standardized margins."""
    sigmoids = [
        _fit_constant_sigmoid(group.n_negative, group.n_positive) for group in groups
    ]
    fittable_groups = {
        fit: group
        for fit, group in enumerate(groups)
        if group.n_negative and group.n_positive and group.span
    }
    if fittable_groups:
        lookup_df = create_small_df(
            margins_df.sparkSession,
            [
                (group.key.asDict(), fit, group.center, group.span)
                for fit, group in fittable_groups.items()
            ],
            f"key {key_type}, fit int, center double, span double",
        )
        scaled_df = margins_df.join(broadcast(lookup_df), "key").selectExpr(
            "fit", "0L AS row_id", "(margin - center) / span AS margin", "label"
        )
        problems = [
            OptimizationProblem(
                fit,
                target=_compute_smoothed_targets(group.n_negative, group.n_positive),
            )
            for fit, group in fittable_groups.items()
        ]
        with Blocks.pack(scaled_df, ["margin", "label"]).cached() as blocks:
            weights, losses = minimize(blocks, problems, 1)
        for (fit, group), (slope, intercept), loss in zip(
            fittable_groups.items(), weights, losses
        ):
            slope /= group.span
            sigmoids[fit] = (
                slope,
                intercept - slope * group.center,
                loss / (group.n_negative + group.n_positive),
            )
    return [
        (group.key.asDict(), group.n_positive, group.n_negative, *sigmoid)
        for group, sigmoid in zip(groups, sigmoids)
    ]


def platt_calibrate(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's ``slope`` and ``intercept`` mapping ``margin`` to log-odds, and the mean ``loss``.

    Groups share each pass over the data. If their number exceeds the broadcast limit, they are fitted in batches.
    """
    spark = scored_df.sparkSession
    margins_df = materialize(
        scored_df.select(struct(*group_cols).alias("key"), "margin", "label")
    )
    key_type = margins_df.schema["key"].dataType.simpleString()
    group_stats_df = margins_df.groupBy("key").agg(
        expr("count_if(label = 0) AS n_negative"),
        expr("count_if(label = 1) AS n_positive"),
        expr("avg(margin) AS center"),
        expr("if(min(margin) < max(margin), stddev_pop(margin), 0D) AS span"),
    )
    schema = f"key {key_type}, {_CALIBRATION_SCHEMA}"
    result_df = create_small_df(spark, [], schema)
    for batch_idx, batch in enumerate(
        batched(group_stats_df.toLocalIterator(), max(1, BROADCAST_ROWS.of(spark)))
    ):
        sigmoids_df = create_small_df(
            spark, _fit_sigmoids(margins_df, batch, key_type), schema
        )
        result_df = (
            result_df.union(materialize(sigmoids_df)) if batch_idx else sigmoids_df
        )
    return result_df.select("key.*", *result_df.columns[1:])


def fit_platt_model(scored_df: DataFrame) -> LinearModel:
    """Run `platt_calibrate` per fit and return a linear model with the margin as its only feature."""
    sigmoids = platt_calibrate(with_fit(scored_df), ["fit"]).collect()
    return LinearModel(
        ("margin",),
        {
            sigmoid.fit: np.array([sigmoid.slope, sigmoid.intercept])
            for sigmoid in sigmoids
        },
    )
