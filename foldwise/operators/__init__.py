"""Composable DataFrame transformations.

Operators that are fitted on data share these column conventions:

``row_id``    a unique bigint
``label``     0 or 1, or null if unknown
features      doubles, null where missing
``fit``       optional; a small integer identifying each cross-validation training set, so that one
              Spark job can process all of them
``is_train``  optional; false for rows that a fit may score but must not train on

Aggregation-only operators take ``by``, a list of grouping columns, and support any number of groups.
"""
