"""Iteratively impute missing values by regressing each feature on the rest (van Buuren and Groothuis-Oudshoorn 2011).

Missing values are initialized to the feature mean. Each sweep processes the features from fewest to most missing
values. A feature is regressed on the current values of the others, using the rows where it is observed, and its
missing values are overwritten with the predictions. Iteration stops once no row changes by 0.001 times the largest
observed value or more.

`ridge` runs the loop in `sweeps` and fits an `imputer`. `forest` runs its own loop over `columns` and fits
a `forest_imputer`.
"""
