"""Text corpus preparation for language-model training: filtering, deduplication, search, archiving and packing.

Nothing else in the library depends on this subpackage. Unless documented otherwise, operators read only the columns
they specify, so other columns can have any name; null text is treated as empty; rows with a null id are skipped
because results could not reference them; and empty input produces empty output.
"""
