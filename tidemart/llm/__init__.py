"""Preparation of text corpora for language models: cleaning, de-duplication,
scoring, formatting and packing, as Spark jobs over tables of documents."""
