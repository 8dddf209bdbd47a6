"""Operators that prepare text and vectors for language-model training.

Each module takes and returns DataFrames; ``queries`` applies each operator to the
stored tables with production parameters. Nothing outside this package imports it.
"""
