"""Tables and analyses built from receipt lines, the largest feed.

Delivery is at-least-once, so lines are deduplicated first. Null amounts count as 0 and totals are net of returns.
"""
