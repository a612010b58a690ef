"""Data quality checks for keys, batches, files and text. They report problems and never block a load."""
