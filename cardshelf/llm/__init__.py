"""Text preprocessing for language model training: filtering, deduplication, scoring and packing.

Most operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- each input row produces one output row, so empty input produces empty output;
- null text is treated as an empty string, and ids may be null or duplicated;
- other columns pass through, but an output column overwrites an input column of the same name;
- results are independent of row order and partitioning.
"""
