"""The array arithmetic that the operators run inside tasks, on one bounded block at a time."""
