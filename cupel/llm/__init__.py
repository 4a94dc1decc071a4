"""Text corpus preprocessing for language model training.

Extraction: `html`, `line_dedup`, `pii`. Selection: `quality`, `language_model`, `exact_dedup`,
`simhash`, `neighbours`. Assembly: `mixing`, `packing`. `queries` applies each to a source folder.

Every operator takes and returns DataFrames. Null text is treated as an empty string. Operators
that add columns preserve all input columns regardless of name, except that an output column
overwrites an input column of the same name.
"""
