"""Preparing text corpora for language-model training.

Each module is one operator on a DataFrame of documents (or web pages): language
identification, line and near-duplicate removal, web archives, quality rules, token counts,
token files, source mixing, credential scans and benchmark decontamination. ``queries`` holds
one runnable query per operator over stored tables.
"""
