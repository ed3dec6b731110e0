"""Operators for preparing text corpora: cleaning, deduplication, search, tokens, chats.

Each module holds one operator with a general interface and one ``run_*`` job that
applies it to a table of a data folder.
"""
