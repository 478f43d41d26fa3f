"""Operators that prepare text corpora for language-model training, as Spark jobs.

Each module holds one operator over DataFrames and, beside it, the job that applies it to the
tables of a data folder. Shared helpers: ``arrays`` (vectorised words and shingles of Arrow text
columns), ``components`` (connected components of a link table), ``tokens`` (cached tokenizer calls).
"""
