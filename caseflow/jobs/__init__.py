"""Batch jobs that apply the operators to a warehouse and persist the results.

Every job is idempotent and safe to rerun after an interruption: IDs are deterministic and writes skip existing rows.
"""
