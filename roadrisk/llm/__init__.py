"""Training data preparation for language models.

===================  ===================================================================================
``language``         Language identification using prediction by partial matching (PPM)
``near_duplicates``  Near-duplicate clustering using MinHash with tensored banding
``decontamination``  Benchmark leak detection using size-partitioned MinHash containment search
``quality``          Quality scoring using a sparse rule ensemble
``toxicity``         Toxic span detection using maximum-scoring segments
``mixing``           Source mixing to target weights using pivotal rounding
``sharding``         Stable shard assignment using weighted rendezvous hashing
``chat``             Conversation tokenization with loss masks
``vector_search``    Approximate nearest neighbour search using learned partitions
``warc``             Web archives with duplicate payloads stored as revisit records
===================  ===================================================================================

``queries`` runs each module on a directory of tables. The rest of the library does not depend on this package.
"""
