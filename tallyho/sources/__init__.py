"""Readers and writers: Parquet tables (:mod:`~tallyho.sources.tables`),
delimited, JSON and per-key outputs (:mod:`~tallyho.sources.writers`), file
listings, comment files and topic lists (:mod:`~tallyho.sources.files`) and
Excel workbooks (:mod:`~tallyho.sources.workbooks`)."""
