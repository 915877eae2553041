"""Machine learning models trained on snapshot history."""
