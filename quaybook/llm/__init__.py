"""Corpus preprocessing for language model training.

Each operator is a module: ``html_extraction``, ``language_id``, ``quality``, ``jaccard_join``, ``suffix_dedup``,
``winnowing``, ``decontamination``, ``secret_scan``, ``sanitisation`` and ``mixing`` for text, and ``neighbours``,
``whitening`` and ``clustering`` for embeddings. ``queries`` applies them to a directory of Parquet tables. The
rest of the library does not depend on this package.

The text operators share these conventions:

- Documents have an integer ``doc_id`` and a ``text`` column. Null text is treated as an empty string.
- Operators return every input row, including duplicates, with the results added as new columns. An existing
  column with the same name as a result is overwritten; all others pass through, regardless of name.
- Empty input produces an empty DataFrame with the same result columns.
- Text is never truncated, and results are deterministic regardless of partitioning.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
