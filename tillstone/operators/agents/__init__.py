"""Analytics on chat agent logs: requests, response messages and tool hook events.

Messages and events have at-least-once delivery and are deduplicated. Type and tool names are matched exactly.
"""
