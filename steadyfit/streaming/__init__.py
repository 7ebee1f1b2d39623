"""Streaming jobs. See `steadyfit.plans` for terminology.

Each job processes all available data and returns its current result. Rerunning it with the same
`out_dir` resumes from its checkpoint with exactly-once semantics. The result does not depend on
batch boundaries or arrival order.

No state is held in memory. Processed ids and running results are stored in tables, and each batch
reads and updates only the affected rows, so out-of-order points are still included.
"""
