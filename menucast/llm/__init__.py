"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames and one job
``(spark, data_dir) -> DataFrame`` that applies it to a whole table. Operators
select the columns they need by name, so extra columns never clash with the
ones they add.
"""
