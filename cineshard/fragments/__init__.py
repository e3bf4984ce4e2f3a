"""Tables stored as numbered fragments, using range or round-robin partitioning.

A layout is one table partitioned by ``fragment``. Its range bounds or round-robin position are
committed together with its rows, so they cannot go stale, and an empty fragment needs no files.
A fragment is a folder that any number of tasks can write and read; it is not tied to one task.
"""
