"""Distributed operators on entry tables and wide tables, and the small final solve."""
