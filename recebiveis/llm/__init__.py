"""Preparing text corpora for language-model training.

Each module holds one operator on a DataFrame of documents or pages; the
runnable ``(spark, folder)`` jobs are in ``recebiveis.llm.queries``.
"""
