"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (`doc_id`, `text` and
any further columns):

    site_lines        drop lines that are boilerplate of their site
    compression       reject repetitive or incompressible texts
    token_files       token ids in seekable compressed files
    exact_copies      find texts that are equal up to white space
    packing           fill fixed-length training sequences
    pieces            SentencePiece ids with the source bytes of every piece
    resharding        even out shards by moving as few bytes as possible
    passages          cut word passages that occur earlier in the corpus
    near_copies       group documents with nearly the same word pairs or shingles
    quality           score texts with an additive model learned from labels

`tables.py` has one function (spark, tables_dir) per published result.
"""
