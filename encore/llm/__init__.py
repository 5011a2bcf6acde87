"""Preparing text and vectors for language-model training, as Spark jobs.

* :mod:`~encore.llm.quality_rules`    -- rule-based document filter.
* :mod:`~encore.llm.packing`          -- documents into full training sequences.
* :mod:`~encore.llm.merge_dropout`    -- varied, lossless subword segmentation.
* :mod:`~encore.llm.secret_scan`      -- credentials in text.
* :mod:`~encore.llm.token_files`      -- token ids as flat, memory-mapped files.
* :mod:`~encore.llm.importance`       -- importance resampling towards good text.
* :mod:`~encore.llm.vector_search`    -- exact nearest vectors.
* :mod:`~encore.llm.jaccard_join`     -- near-duplicate documents.
* :mod:`~encore.llm.personal_data`    -- personal data in text.
* :mod:`~encore.llm.substring_dedup`  -- long passages that repeat.

:mod:`~encore.llm.queries` binds them to the tables of a folder.  Executors
need this package (``--py-files``) and the Python libraries it imports.
"""
