"""Column expressions built from column names, independent of session time zone and ANSI mode.

Larger expressions are written as SQL strings, which take one JVM call instead of one per operator.
This matters because streaming jobs rebuild their query plans for every micro-batch.
"""
