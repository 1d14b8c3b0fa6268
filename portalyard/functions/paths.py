"""SQL expressions for parsing and classifying file paths. Paths are relative to the download folder."""

from __future__ import annotations

from portalyard.functions.sql import literal

RESOURCE_ID = "[a-z0-9]{4}-[a-z0-9]{4}"

_JSON_FILE = r"(?i)\.json\z"
_METADATA_FILE = "(?i)metadata"
_JSON_DATA_FILE = rf"(?:\A|/){RESOURCE_ID}(?i:\.json)\z"
_DELIMITED_DATA_FILE = rf"(?:\A|/){RESOURCE_ID}\.[ct]sv\z"


def file_name(path: str) -> str:
    """Extract the file name, which is the text after the last slash."""
    return f"substring_index({path}, '/', -1)"


def extract_portal(path: str) -> str:
    """Extract the portal name from the top-level folder, or an empty string if the path has no folder."""
    return f"IF(contains({path}, '/'), substring_index({path}, '/', 1), '')"


def is_safe_relative_path(path: str) -> str:
    """Check that the path is relative and safe from traversal: no segment is empty, ``.`` or ``..``."""
    return f"(NOT arrays_overlap(split({path}, '/'), array('', '.', '..')))"


def is_catalog_path(path: str) -> str:
    """Check whether the path is a JSON file other than a single resource's data or metadata export."""
    return (
        f"({path} RLIKE {literal(_JSON_FILE)} AND NOT {path} RLIKE {literal(_METADATA_FILE)}"
        f" AND NOT {path} RLIKE {literal(_JSON_DATA_FILE)})"
    )


def is_dataset_path(path: str) -> str:
    """Check whether the file name is a resource id with a ``.csv`` or ``.tsv`` extension."""
    return f"({path} RLIKE {literal(_DELIMITED_DATA_FILE)})"


def dataset_id(path: str) -> str:
    """Extract the resource id from a dataset's file name."""
    return f"substring({path}, -13, 9)"


def delimiter_for_path(path: str) -> str:
    """Infer the field delimiter from a dataset's file extension."""
    return f"IF(endswith({path}, '.tsv'), '\\t', ',')"


def checksum(content: str) -> str:
    """Compute the SHA-1 of a file's bytes as uppercase hexadecimal."""
    return f"upper(sha1({content}))"
