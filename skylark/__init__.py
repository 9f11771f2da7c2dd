"""skylark: Spark jobs for a keyword-tracked post feed and a smart-device event feed.

The package is a set of plain functions over Spark DataFrames:

* ``skylark.sources``   readers for the raw inputs (files, archives, topic records, stopword files)
* ``skylark.functions`` column expressions (splitters, tokenizers, the Porter stemmer, payload codec)
* ``skylark.operators`` DataFrame -> DataFrame steps (language labels, word counts, events, features)
* ``skylark.plans``     complete batch jobs that read a folder of tables and return a result
* ``skylark.streaming`` Structured Streaming jobs built from the same steps

Stateless steps work unchanged on batch and streaming DataFrames.
"""

__version__ = "0.1.0"
