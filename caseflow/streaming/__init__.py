"""Structured Streaming jobs that keep warehouse tables up to date.

Results are unaffected by micro-batch boundaries, restarts, duplicates or how late a row arrives.
"""
