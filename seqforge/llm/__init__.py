"""Text preprocessing for language-model training: cleaning, deduplication, mixing and tokenization.

Every operator takes a DataFrame of documents with `doc_id` (an integer) and `text`, and processes
each text without truncation. Unless its docstring says otherwise:

- Null text is treated as an empty string, and empty input produces empty output.
- Each input row produces one output row, so duplicate rows and duplicate or null ids are preserved.
- Other input columns are never read. Any that share a name with an output column are overwritten.
- Results are independent of row order and partitioning.

Intermediate tables are written to `spark.checkpoint.dir`, so losing an executor only requires
retrying its running tasks.
"""
