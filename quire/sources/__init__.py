"""Readers, parsers and writers: tables in, typed DataFrames out, and text files back out."""
