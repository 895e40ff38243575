"""Analyses of the monthly sales table.

Sales rows are not deduplicated. Sums ignore nulls and are null when there are no non-null values.
Ratios with a null or zero denominator are null, and results are not rounded for display.
"""
