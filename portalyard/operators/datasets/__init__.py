"""Read, profile, relate and combine the downloaded CSV and TSV files in bulk.

The input is always ``records``, with one row per record: ``(path, record_no, record_text)``. Record 0 is the header.
Records may be duplicated and may arrive in any order. This package uses the following terms:

dataset
    A file named ``<resource id>.csv`` or ``<resource id>.tsv`` with a well-formed header.
data row
    A well-formed record after the header, deduplicated.
cell, value
    A data row has one cell per header column. A value is a cell trimmed of spaces, or null if the result is empty.
label
    A column name, trimmed and lowercased.
"""
