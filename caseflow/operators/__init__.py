"""Business rules implemented as DataFrame transformations.

Operators accept raw tables, which may contain duplicates, and write nothing except checkpoints.
"""
