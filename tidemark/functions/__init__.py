"""Column-expression helpers: time buckets, distributions, parsing, seeded randomness.

All of them build Spark ``Column`` expressions, so they run inside whole-stage
codegen (or, for the distribution tails, as one JVM call per result row).
"""
