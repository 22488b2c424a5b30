"""Dataset-agnostic DataFrame transformations, parameterized by column name.

No operator collects all raw rows of a key in one task, unless the result is a list of those rows.
Operators that require a small input, such as one row per day, document that requirement.
"""
