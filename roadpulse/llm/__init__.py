"""Text corpus preparation for language-model training. No other part of the library depends on it.

``quality``          document-level and host-level quality filtering
``near_duplicates``  near-duplicate document clustering, using ``superminhash`` sketches
``repeats``          deduplication of passages seen in earlier documents, using ``suffix_arrays``
``pii``              pseudonymization of the personal data detected by ``entities``
``mixing``           sampling to target proportions of source, language and topic
``bpe``              byte-level byte-pair encoding and decoding
``language``         compression-based language identification
``chat``             formatting of conversations as training text with a loss mask
``neighbours``       nearest-neighbour search over embeddings
``revisits``         resolution of web archive revisit (not-modified) records to their content
``queries``          entry points that run these operators on a directory of input tables

Every operator processes texts without truncation and returns an empty result for an empty table.
"""
