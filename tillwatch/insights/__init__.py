"""Fraud report views for analysts: summaries, cases, locations and watchlists."""
