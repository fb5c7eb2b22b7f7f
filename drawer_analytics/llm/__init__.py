"""Preparing text for training language models: cleaning, mixing and packing.

Each module holds one operator over DataFrames and one job of
``(spark, data_dir)`` that applies it to a whole table and reports what it
did to every row.  Intermediate tables are written to the session's shared
folder (``spark.checkpoint.dir``), so a lost executor costs a re-run of its
tasks and nothing more.

``line_dedup``        drop lines that several documents share
``simhash``           group documents whose fingerprints differ in few bits
``suffix_dedup``      cut long byte passages that occur elsewhere
``embedding_dedup``   link vectors by cosine similarity
``quality_rules``     text rules per document, failure rates per source
``url_filter``        rules and learned path templates over addresses
``main_text``         the article text of web pages
``mixing``            repeat or sample documents to weighted source targets
``packing``           fill fixed-length training sequences
``token_files``       token ids in Arrow files with random access
"""
