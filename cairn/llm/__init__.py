"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface (DataFrames in and out);
`cairn.llm.jobs` applies them to the tables of a folder.
"""
