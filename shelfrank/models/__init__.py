"""Models trained on the catalog and its price history."""
