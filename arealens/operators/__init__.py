"""Reusable DataFrame steps: checked broadcast joins, column statistics, composites and ranks, scenario scoring."""
