"""Structured Streaming jobs that incrementally update tables as source data arrives.

Late rows are never dropped and deduplication has no time limit, so results are independent of arrival
order, micro-batch boundaries and restarts. The trade-off is that every row must be tracked. This state
lives in a ledger on shared storage, from which each batch reads only relevant entries; executors are stateless.
"""
