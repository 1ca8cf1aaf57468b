"""Model explainability: per-row Shapley values and global feature importance.

Every explainer returns one row per explained row and ``feature``, with its ``value``, its Shapley value ``phi``
and the ``base_value``. The base value plus the sum of a row's phi values equals the model's output for that row.
"""
