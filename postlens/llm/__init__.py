"""Operators that turn raw documents and web pages into training data for language models.

Each operator takes DataFrames and selects only the columns it needs, so extra columns cannot cause
name collisions. Null text is treated as empty, and empty input produces empty output. `jobs` runs
the operators on a directory of tables. Nothing outside this subpackage depends on it.
"""
