"""Operators that prepare text, vectors and tokens for training language models.

Every operator takes and returns DataFrames. The functions named after a job
take ``(spark, data_dir)`` and apply an operator to a whole input table.
"""
