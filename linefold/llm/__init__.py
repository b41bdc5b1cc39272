"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with its general interface; `queries` applies
them to a tables folder. Texts are read as Arrow batches and looked at as bytes
(`textwords`), so a word costs nanoseconds rather than a Python object.
"""
