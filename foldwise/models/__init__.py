"""Binary classifiers that fit a whole parameter grid on many training sets in one series of Spark jobs."""
