"""Random forests.

`classifier` handles tuning. `model` scores rows against any table of tree nodes, using `routing` or `large` when the
table is too large to broadcast. `grove` is the Spark training job: `stands` defines its work units, `histograms` splits
large nodes, `frontier` holds pending nodes, and `homes` handles small nodes. `splits` and `trees` run inside tasks.
"""
