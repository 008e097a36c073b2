"""Operations of a text-corpus pipeline: filters, deduplication, tokenisation, packing, archives and scoring.

Each module holds one operator with its own general interface and a thin query over the input tables.
"""
