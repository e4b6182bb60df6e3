"""Operators: DataFrame-to-DataFrame transforms of the registry and the detector facts."""
