"""Preparing text corpora for language-model training: tokenizing, filtering, de-duplication,
scoring, extraction and packing, each as a Spark job over a whole table."""
