"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames and, below it, the job that applies
the operator to a folder of tables with production parameters.
"""
