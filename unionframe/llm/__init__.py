"""Preparing text corpora for language-model training.

Each module holds one operator: a function over DataFrames with its own
general interface, and a ``run_<name>(spark, tables_dir)`` entry point that
applies it to a whole delivered table.
"""
