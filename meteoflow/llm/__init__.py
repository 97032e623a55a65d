"""Operators that prepare text for language-model training, as Spark DataFrame jobs.

Each module holds one operator with its own interface and, where the job runs over a folder of
tables, a function of ``(spark, data_dir)`` that applies it to a whole table.
"""
