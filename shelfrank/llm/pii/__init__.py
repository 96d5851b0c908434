"""PII detection using fixed patterns, plus candidates accepted by a gradient-boosted tree classifier."""
