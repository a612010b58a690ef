"""Machine learning models trained on transactions and investigators' verdicts."""
