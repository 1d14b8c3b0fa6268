"""Text corpus preprocessing for language model training.

Each operator takes a DataFrame of documents with ``doc_id`` and ``text`` columns and returns the same rows with added
columns; only ``collocations`` and ``neighbours`` return different rows. These rules apply in addition to each
operator's docstring:

* Null text is treated as an empty string. Invalid UTF-8 bytes are read as U+FFFD.
* Texts are never split or truncated. A task needs memory for one batch of texts, or for the longest text if larger.
* Each input row produces one output row, including duplicate rows and rows with a null or non-unique ``doc_id``. Empty
  input produces empty output.
* ``relative_lz`` and ``jaccard`` give precedence to the smallest id, so ids must be numbers or numeric strings; any
  other id fails the job with a descriptive error. Other operators accept any id.
* Other columns pass through regardless of content. An added column overwrites an input column of the same name.

=====================  ==========================================================================================
``relative_lz``        Remove passages found in an earlier document, using relative Lempel-Ziv parsing
``suffix_dedup``       Remove duplicate byte strings, using suffix arrays built with induced sorting
``jaccard``            Join and cluster near-duplicates exactly, using prefix filters under several token orders
``fingerprints``       Mergeable bottom-k sketches for Jaccard similarity, containment and distinct shingles
``decontamination``    Detect and remove benchmark passages, using a generalised suffix automaton
``toxicity``           Score toxicity with a linear classifier trained by weak supervision
``pii``                Detect and redact personal data with patterns and boosted trees
``bpe``                Byte-level BPE encoding and decoding
``token_counts``       Count word pieces in linear time
``sharding``           Partition rows into shards of near-equal size, using sampled split points
``fill_in_middle``     Move a middle span of each text to its end, finding cuts with an indexable skip list
``neighbours``         Approximate nearest neighbour search over embeddings, using balanced posting lists
``collocations``       Mine and score frequent phrases, using merge joins of their occurrences
=====================  ==========================================================================================
"""

from portalyard.session import register_pickle_by_value

register_pickle_by_value(__name__)
