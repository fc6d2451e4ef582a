"""Preparation of text corpora for language-model training.

Operators take and return DataFrames. Text work runs in Arrow batches inside Spark tasks;
joins, grouping and ordering are Spark's.
"""
