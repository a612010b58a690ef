"""Individual steps of the daily job, for tracing why a transaction was or was not reported."""
