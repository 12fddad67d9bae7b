"""Operators that prepare large text corpora for language-model training.

Each module holds one operator with its own general interface; ``queries``
applies them to whole tables with production parameters.
"""
