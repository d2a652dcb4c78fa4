"""Text corpus preprocessing for language model training.

Nothing else in the library imports this package. Its operators share three conventions:

- Null text is treated as an empty string, and texts are always processed in full.
- Every input row gets a result, including duplicates and rows without an id. Empty input produces empty output.
- Operators that add columns overwrite input columns of the same name and pass all others through.
"""
