"""Preparation of text corpora for language-model training.

One module per operator; each takes and returns DataFrames:

* ``quality``        document rules and line frequency across documents
* ``linededup``      removal of repeated three-line windows
* ``jaccard``        exact near-duplicate join on word shingles
* ``decontaminate``  search for benchmark items inside documents
* ``bpe``            byte-level BPE encoding and decoding
* ``substrings``     removal of byte strings that occur earlier in the corpus
* ``ctw``            context-tree-weighted scoring of texts
* ``secrets``        search for credentials by the names they are assigned to
* ``urls``           allow and block decisions for URLs
* ``shards``         distribution of documents over shards of equal size
* ``negatives``      hard negatives of embedding anchors, by exact scores
* ``centroids``      clustering of embeddings, in exact whole numbers
* ``factorization``  quality scores learnt from labelled documents
"""
