"""DataFrame transformations.

Top-level modules are general-purpose building blocks. Each subpackage covers one domain: its
``queries`` module applies the transformations to the tables in a directory, and its ``sql`` directory
holds equivalent SQL queries that the tests use as a reference.
"""
