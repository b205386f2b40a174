"""Compositions of the operators into complete jobs."""
