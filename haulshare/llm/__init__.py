"""Prepare text corpora for language-model training: filtering, deduplication, scrubbing and mixing.

Every operator takes a DataFrame and the names of its input columns. Unless documented otherwise, it returns the same
rows with result columns added. These replace input columns of the same name, and all other columns pass through.
"""
