"""Corpus preparation for language-model training, as Spark jobs.

Every module holds one operator with a general interface, and the job that
applies it to a folder of tables.  Nothing outside this package imports it.
"""
