"""End-to-end jobs from input to stored report: the daily run, the backfill and the restatement."""
