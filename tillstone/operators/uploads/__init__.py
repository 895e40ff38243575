"""Validate and parse uploaded CSV lines, assign IDs to sign-ups, and merge records into a table."""
