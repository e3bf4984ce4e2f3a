"""Multi-step pipelines that turn raw input into stored tables.

Each takes a ``run`` name. Every table records the runs that wrote to it, so rerunning an
interrupted job with the same name skips completed steps and runs the rest.
"""
