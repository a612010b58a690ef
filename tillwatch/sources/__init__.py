"""Readers and writers for the bank's database, CSV extracts, the inbox, and staging and warehouse tables."""
