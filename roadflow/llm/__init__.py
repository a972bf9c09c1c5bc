"""Text preprocessing for language model training.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Unless an operator states otherwise,
null text is treated as empty, every row gets its own result even if it is a duplicate or has a null
ID, and empty input produces empty output. Added columns overwrite existing ones of the same name.

Nothing else in the library depends on this package.
"""
