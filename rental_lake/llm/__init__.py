"""Text corpus preparation for language model training. Not imported by the rest of the library.

======================  ===========================================================================
``language``            Nearest-centroid language identification with a reject option
``jaccard``             Near-duplicate text detection using an exact Jaccard join on word shingles
``embedding_dedup``     Near-duplicate vector detection using cross-polytope hashing
``line_dedup``          Line deduplication against earlier documents, as a per-document keep bitmap
``collocations``        Collocation mining using level-wise joins of sorted occurrences
``hard_negatives``      Retrieval triplet mining using Hilbert-ordered blocks with zone maps
``decontamination``     Detection of benchmark items in documents, within a maximum edit distance
``sanitisation``        Sanitisation of personal identifiers and terms that could reveal them
``secret_scan``         Credential detection, with false positives filtered by a random forest
``chat``                Chat template rendering with round-trip validation
``packing``             Token sequence packing with the target source mixture in every window
``training_order``      Shuffled binary shards for sequential, resumable reading
``web_archives``        Byte-range reads of WARC records in ZIP packages
======================  ===========================================================================

Operators that add columns preserve all input rows and columns, but overwrite existing columns of
the same name. Other operators read only the columns they specify. Invalid UTF-8 never fails an
operator: wherever text is decoded, invalid bytes become the Unicode replacement character.
"""
