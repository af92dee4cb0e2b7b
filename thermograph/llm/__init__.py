"""Preparing text for language-model training: filters, near duplicates, mixing, packing.

Every operator takes and returns DataFrames; the job functions beside them take
``(spark, data_dir)`` and read the stored tables.  Nothing else in the library
imports this subpackage.
"""
