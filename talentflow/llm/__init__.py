"""Preparing text corpora for language-model training: near-duplicate removal,
benchmark decontamination, quality scoring, packing, page extraction, URL and
license screening."""
