"""Operators and jobs that prepare text corpora for training language models.

Every operator takes DataFrames and column names and works for any table; each module
ends with the job that applies its operator to the tables of one folder.
"""
