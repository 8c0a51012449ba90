"""Preparation of text corpora for language-model training: filters, scores, joins, archives and mixing."""
