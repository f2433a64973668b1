"""Preparing training text at scale: filters, classifiers, deduplication, tokens and packing.

Each operator takes and returns DataFrames; ``corpus_queries`` holds the jobs
that run them over a folder of tables.
"""
