"""Preparing text corpora for training language models.

Each module holds one operator on a corpus, a function from DataFrames to a
DataFrame, and its ``run_*`` job over the tables of a folder:

* ``quality``       graded quality model; rejects poor and abusive documents
* ``near_dedup``    near-duplicate groups by minimum hashes of word shingles
* ``repeats``       removal of byte passages that occur more than once
* ``decontaminate`` finds benchmark passages inside documents
* ``vectors``       near-duplicate embeddings by graph search
* ``language``      language of a text by a recurrent network over its bytes
* ``katz``          n-gram language model with backoff, and its scores
* ``host_trust``    allow and block verdicts for urls, spread over links of hosts
* ``source_mix``    sampling towards target shares of source, language and topic
* ``pieces``        SentencePiece encoding and decoding in vectorised merge rounds
* ``whitening``     embeddings on their principal components, with variance one
* ``manifest``      a Merkle tree over a dataset, with proofs and versions
* ``sharding``      even shards that keep linked documents together

``words`` and ``links`` hold what several of them share.
"""
