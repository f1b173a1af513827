"""Preparation of text corpora for training language models.

Every operator takes and returns DataFrames and knows nothing of a folder layout;
``tessera.llm.jobs`` applies them to the tables of one data folder.
"""
