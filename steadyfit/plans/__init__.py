"""Batch jobs. Each takes a SparkSession and a directory of input tables, and returns its result.

The job docstrings use these terms:

- A point is *usable* if its x and y are finite.
- A *duplicate* is a row redelivered with the same `point_id`. Each job states whether it counts.
- A set's *active line* is the finite `a` and `b` that `point_sets` lists for it.
- A *residual* is the vertical distance `|y - (a*x + b)|`. An *inlier* has one below the cutoff.
- A line's *score* sums the residuals, each capped at the cutoff. An unusable point adds the cutoff.

Jobs that write output take an `out_dir`, which defaults to a new directory under the shared
checkpoint directory. `sql/` holds reference queries for testing the jobs that have a unique result.
"""
