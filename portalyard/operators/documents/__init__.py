"""Extract tables from documents: links in analysts' notebooks and the layout of PDF data dictionaries."""
