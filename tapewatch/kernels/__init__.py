"""Algorithms that cannot be expressed in SQL. They run inside tasks, on rows that Spark has partitioned and sorted."""
