"""Operators for preparing text corpora for language-model training.

Every operator takes and returns DataFrames and runs over the whole table it is
given.  Intermediate tables go to the shared folder named by
``spark.checkpoint.dir``, so a lost executor costs a rerun of a few tasks.
"""
