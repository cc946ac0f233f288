"""Operators for preparing language-model training text at corpus scale.

Each module holds one operator as a function from DataFrame to DataFrame. ``queries`` binds
the operators to the stored tables. Text work runs in Arrow batches inside Spark tasks;
Spark partitions, joins and shuffles the rows.
"""
