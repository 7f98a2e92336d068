"""Skew-resistant ordered computations that never process a whole series in one task.

A window partitioned only by symbol is skewed: a hot symbol can send a third of the data to one
task. These operators split each series into blocks, process the blocks in parallel and propagate
only small summaries between them. Results do not depend on the block boundaries.
"""
