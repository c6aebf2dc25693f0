"""Table operators, each a DataFrame-in, DataFrame-out function.

They serve bounded tables and, where Spark allows, streaming DataFrames
(ranking windows and size-checked joins need a bounded table or a
micro-batch).
"""
