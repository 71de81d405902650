"""Text corpus preprocessing for language model training.

``html_extraction``  main-text extraction from web pages using tag-path ratios
``url_filters``      URL allow/block classification using listed and mined rules
``quality``          line-level filters, and rejection of documents that lose too much text
``simhash``          near-duplicate clustering
``substring_dedup``  removal of passages that appear in an earlier document
``suffix_dedup``     removal of byte strings repeated anywhere in the corpus
``decontamination``  benchmark contamination detection, built on ``positional_index``
``pii``              PII detection and redaction
``bpe``              byte-level BPE encoding and decoding
``sharding``         shard assignment that stays stable as the cluster grows
``conversations``    minimum-cost repair of malformed conversations
``mixing``           interleaving of sources according to their target weights
``alignment``        token alignment between two tokenizers, grouped by byte span
``plans``            pipelines that run each operator over a directory of tables
``cli``              command-line interface for each operator

Document operators require the columns ``doc_id`` and ``text``. See ``rows`` for how they handle
nulls, duplicate rows and additional columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
