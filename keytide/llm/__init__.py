"""Operators for preparing training text at scale: duplicate removal, tokenizing,
quality and toxicity scoring, page extraction, vector search and source mixing.

Every operator is a function over DataFrames with column names as parameters.
:mod:`keytide.llm.jobs` holds ready-made jobs ``(spark, data_dir) -> DataFrame``
over the ``documents``, ``labels``, ``pages`` and ``embeddings`` tables.
Nothing else in the library imports this subpackage.
"""
