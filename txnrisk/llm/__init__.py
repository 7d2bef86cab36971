"""Operators that turn a crawled text corpus into training data.

Every operator takes and returns Spark DataFrames; the functions that take
``(spark, data_dir)`` apply an operator to the tables of a data folder.
"""
