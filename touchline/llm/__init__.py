"""Operators for preparing text corpora for language-model training, and the pipeline built from them."""
