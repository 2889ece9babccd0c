"""Jobs that prepare web documents as training data for language models.

Each module holds one operator: quality rules, token counts, URL filters,
the token-id store, near duplicates, language identification, benchmark
decontamination, personal data, byte-level BPE and quotation links.
``jobs`` runs them on a folder of tables.
"""
