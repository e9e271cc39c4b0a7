"""Operators that prepare text corpora for language-model training.

Each module holds one operator; ``flakeline.llm.queries`` applies them to whole tables. Nothing
outside this subpackage imports it.
"""
