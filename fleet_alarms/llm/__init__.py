"""Operators that prepare a text corpus for training a language model.

Text operators take a DataFrame with `doc_id` and `text` columns and return one row per input row.
They read only the columns they name, so extra columns cannot cause name collisions. Where supported, the
`keep` argument lists input columns to pass through; an output column replaces one of the same name.
Empty input produces empty output. `jobs` applies each operator to its table with production settings.
"""
