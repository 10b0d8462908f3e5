"""Whole jobs composed from the operators: features, training, scoring."""
