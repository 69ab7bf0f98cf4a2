"""Preparing text documents for language-model training.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to a folder of tables.  Documents have an integer id and a text.
"""
