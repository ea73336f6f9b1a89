"""Operators that prepare a text corpus for training a language model.

All operators follow the same conventions. Null text is treated as an empty string. Words are
delimited by ASCII whitespace. Unused columns pass through unless documented otherwise, and output
columns overwrite input columns of the same name. Empty input produces empty output.

The rest of the library does not depend on this package.
"""
