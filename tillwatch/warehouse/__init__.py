"""Warehouse tables and the load and merge jobs that maintain them."""
