"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame, and a job
``(spark, tables_dir)`` that applies it to a whole table. ``texts`` and ``repeats`` hold
what several operators share: word and window hashes, and the exchange that finds keys
occurring more than once in the corpus.
"""
