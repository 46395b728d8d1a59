"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns a DataFrame; the functions that take
``(spark, data_dir)`` run an operator over the tables of one folder.
"""
