"""Training-data operators: language, duplicates, contamination, personal data, licences, mixing.

Every operator takes and returns DataFrames and scales with the number of documents; ``jobs``
applies them to a folder of tables.
"""
