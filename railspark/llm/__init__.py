"""Operations that prepare text collections for language-model training.

Every module takes DataFrames and returns DataFrames.  ``queries`` holds the same
operations as jobs of a session and a folder of tables.
"""
