"""Reusable table operators: latest record per key, pattern matching, concentration,
fact ranking and zero-filled grids."""
