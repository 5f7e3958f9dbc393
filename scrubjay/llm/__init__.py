"""Operators that prepare text, pages, vectors and chats for training language models.

Each module holds one operator over a DataFrame; :mod:`scrubjay.llm.jobs` applies
them to the tables of a folder.
"""
