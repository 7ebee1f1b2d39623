"""DataFrame operators, from skew-safe joins and windows to end-to-end model fitting."""
