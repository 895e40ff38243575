"""Multi-step jobs that write tables and files.

Each job takes a target ``Schema``, passes data downstream only through its persisted outputs, and can be
rerun after an interruption. ``queries`` runs each job against a folder of tables, in scratch space.
"""
