"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (or conversations):

* ``line_frequency``   quality statistics; rejects texts made of lines their host repeats
* ``near_duplicates``  SimHash fingerprints linked within a bit distance
* ``benchmark_search`` passages of benchmark items found in the documents
* ``languages``        language prediction by naive Bayes over character n-grams
* ``personal_data``    e-mail, network, card, phone and bank account spans, and their masking
* ``token_edits``      token counts kept up to date under edits
* ``shards``           contiguous shards of equal byte size
* ``pieces``           SentencePiece ids by a streaming search, and their decoding
* ``tool_calls``       tool calls linked to their results as canonical JSON
* ``licences``         licence statements recognised by word bigrams
* ``periodic_runs``    stretches that repeat the same words, and texts without the repeats
* ``token_records``    token ids in binary record files with an offset index
* ``lexical_search``   the best documents for each of a set of query texts

``jobs`` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel inside the tasks, so executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
