"""Structured Streaming versions of the incremental jobs.

Every stream keeps its progress (and any operator state) in a checkpoint folder, and writes
each micro-batch to a folder named after the batch id with an overwrite, so a batch replayed
after a restart replaces its own earlier output instead of adding to it: a restart neither loses
nor repeats input. The maintained tables are read back with an order-independent merge
(maximum or sum), so results do not depend on arrival order or batch boundaries.
"""
