"""Operators for preparing language-model training data from web-scale tables.

Nothing else in the library imports this subpackage.  Each module holds one operator with
its own general interface, and next to it the job that applies it to a folder of tables.
"""
