"""Column expressions shared by the operators: tokenizing, case folding and line parsing."""

from quire.functions.text import SEPARATOR_RUN, fold_case, split_tokens

__all__ = [
    "SEPARATOR_RUN",
    "fold_case",
    "split_tokens",
]
