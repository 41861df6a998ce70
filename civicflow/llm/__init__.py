"""Preparation of text corpora for training language models: language
identification, exact and near duplicates, repeated passages, quality rules
and scores, licence and secret scans, source mixing and tokenisation."""
