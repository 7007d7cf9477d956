"""Models trained on warehouse data.

Training rows are first aggregated into weighted groups in a single pass, so the cost of each
optimizer iteration is independent of table size. All rows are used, with no sampling.
"""
