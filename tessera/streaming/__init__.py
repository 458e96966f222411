"""Incremental jobs: append-only stream sinks and keyed merge tables that stay exact across batches."""
