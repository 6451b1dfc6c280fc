"""Column expressions: banding and scoring, advert field parsing, HTML extraction.

Each function returns a ``Column`` built from Spark's built-in functions, so it
runs inside whole-stage code generation with no Python in the hot path.
"""
