"""Operators for preparing text corpora for language-model training.

Each module holds one operator as ``DataFrame -> DataFrame`` functions, and a
``run_*`` job that applies it to the tables of a folder. Texts are always read
whole; work inside tasks is vectorised over blocks of bytes (``text_blocks``).
"""
