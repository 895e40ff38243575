"""Analyses of the member table.

Labels are matched exactly, and null forms its own group. Sums and means ignore nulls and return null
if there are no values. Recency and tenure are relative to a given reporting date, never the system clock.
"""
