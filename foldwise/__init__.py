"""Profile, clean, model and explain labelled tables on Spark, without leakage between folds."""
