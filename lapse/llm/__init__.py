"""Operators that prepare text, embeddings and web pages for language-model training.

Every operator is a function from DataFrame to DataFrame.  Text is processed
in Arrow batches inside tasks; Spark partitions, shuffles and recovers the work.
"""
