"""Reference implementations of the core primitives: JSON fields, catalog entries, tokens, records and cells."""

import hashlib
import json
import re
import unicodedata
from collections import defaultdict, namedtuple
from dataclasses import dataclass
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import groupby

RESOURCE_ID_PATTERN = "[a-z0-9]{4}-[a-z0-9]{4}"
COLUMN_ARRAY_FIELDS = (
    "columns_name",
    "columns_field_name",
    "columns_datatype",
    "columns_description",
)

Column = namedtuple("Column", "number field_name data_type name description")
Entry = namedtuple("Entry", "path pos value id domain")
Resource = namedtuple("Resource", "id domain value change_id")


def group_by_key(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def most_common_value(counter):
    """Return the most frequent value and its count, breaking ties by the smallest value."""
    return min(
        counter.items(), key=lambda item: (-item[1], item[0]), default=(None, None)
    )


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(
        text.decode() if isinstance(text, bytes) else text,
        parse_constant=reject_constant,
    )


def parse(text):
    try:
        return parse_strict_json(text)
    except (TypeError, ValueError):
        return None


def member(value, path):
    for name in path.split("."):
        value = value.get(name) if isinstance(value, dict) else None
    return value


def array(value, path):
    field_value = member(value, path)
    return field_value if isinstance(field_value, list) else []


def at(items, index):
    return items[index] if index < len(items) else None


def sha1(content):
    return hashlib.sha1(content).hexdigest().upper()


def parse_utc_timestamp(text):
    try:
        timestamp = datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def columns(value):
    names, field_names, types, descriptions = (
        array(value, f"resource.{name}") for name in COLUMN_ARRAY_FIELDS
    )
    return [
        Column(i + 1, at(field_names, i), at(types, i), name, at(descriptions, i))
        for i, name in enumerate(names)
    ]


def get_domain_listings(tables):
    responses = sorted(tables["domain_lists"], key=lambda row: row["list_id"])
    listings = (
        item for row in responses for item in array(parse(row["body"]), "results")
    )
    return [(member(item, "domain"), member(item, "count")) for item in listings]


def is_catalog_path(path):
    lower_path = path.encode().lower()
    stem = path.rsplit("/", 1)[-1][:-5]
    return (
        lower_path.endswith(b".json")
        and b"metadata" not in lower_path
        and not re.fullmatch(RESOURCE_ID_PATTERN, stem)
    )


def group_files_by_crawl(tables):
    """Map each crawl number, in ascending order, to its deduplicated files sorted by path."""
    files = {(row["crawl_no"], row["path"]): row for row in tables["crawl_files"]}
    return group_by_key(
        (files[key] for key in sorted(files)), lambda row: row["crawl_no"]
    )


def get_latest_crawl_files(tables):
    return [[], *group_files_by_crawl(tables).values()][-1]


def parse_file_entries(file):
    values = array(parse(file["content"]), "results")
    return [
        Entry(
            file["path"], pos, v, member(v, "resource.id"), member(v, "metadata.domain")
        )
        for pos, v in enumerate(values)
    ]


def entries(files):
    return [
        entry
        for file in files
        if is_catalog_path(file["path"])
        for entry in parse_file_entries(file)
    ]


def first_entries(catalog_entries):
    first_by_id = {}
    for entry in sorted(catalog_entries, key=lambda entry: (entry.path, entry.pos)):
        if entry.id is not None:
            first_by_id.setdefault(entry.id, entry)
    return first_by_id


def stored(tables):
    rows = tables["stored_resources"]
    return {
        row["resource_id"]: Resource(
            row["resource_id"], row["domain"], parse(row["envelope"]), None
        )
        for row in rows
    }


def changes(tables):
    changes_by_id = {row["change_id"]: row for row in tables["resource_changes"]}
    return sorted(
        changes_by_id.values(), key=lambda row: (row["changed_at"], row["change_id"])
    )


def get_final_resources(tables):
    resources = stored(tables)
    for change in changes(tables):
        key = change["resource_id"]
        resources.pop(key, None)
        if change["change_type"] != "delete":
            resources[key] = Resource(
                key, change["domain"], parse(change["envelope"]), change["change_id"]
            )
    return resources


def split_token_runs(text):
    def is_token_char(character):
        category = unicodedata.category(character)
        return category[0] in "LN" or category == "Co"

    return [
        (is_token, "".join(run)) for is_token, run in groupby(text or "", is_token_char)
    ]


def fold(token):
    def strip_diacritics(letter):
        is_latin = unicodedata.name(letter, "").startswith("LATIN")
        return unicodedata.normalize("NFD", letter)[0] if is_latin else letter

    return "".join(
        strip_diacritics(letter)
        for letter in token.lower()
        if not unicodedata.combining(letter)
    )


def tokens(text):
    return [fold(run) for is_token, run in split_token_runs(text) if is_token]


def highlight(text, term):
    if text is None:
        return None
    return "".join(
        f"<b>{run}</b>" if is_token and fold(run) == term else run
        for is_token, run in split_token_runs(text)
    )


def split(record, delimiter):
    """Split a delimited record into fields, or return None if it is malformed."""
    fields, i = [], 0
    while True:
        if record[i : i + 1] == '"':
            text, i = "", i + 1
            while record[i : i + 1] != '"' or record[i : i + 2] == '""':
                if i >= len(record):
                    return None
                text += record[i]
                i += 2 if record[i] == '"' else 1
            i += 1
            if record[i : i + 1] not in ("", delimiter):
                return None
        else:
            end = (record + delimiter).index(delimiter, i)
            text, i = record[i:end] or None, end
        fields.append(text)
        if i >= len(record):
            return fields
        i += 1


def split_records(text, delimiter):
    """Split text into records, joining lines inside an open quote unless that never yields a well-formed record."""
    lines = text.removesuffix("\n").split("\n")
    records = []
    start = 0
    while start < len(lines):
        end = start + 1
        while end < len(lines) and not split(
            partial_record := "\n".join(lines[start:end]), delimiter
        ):
            if not split(partial_record + '"', delimiter):
                break
            end += 1
        if not split("\n".join(lines[start:end]).removesuffix("\r"), delimiter):
            end = start + 1
        records.append("\n".join(lines[start:end]).removesuffix("\r"))
        start = end
    return records


def detect_dialect(content):
    """Return a file's encoding, delimiter, whether the delimiter is uncertain, header and data row count."""
    try:
        encoding = "UTF-16" if content[:2] in (b"\xff\xfe", b"\xfe\xff") else "UTF-8"
        text = content.decode(encoding)
    except UnicodeDecodeError:
        encoding, text = "ISO-8859-1", content.decode("latin-1")
    candidates = []
    for delimiter in ",\t;|":
        rows = [split(record, delimiter) for record in split_records(text, delimiter)]
        if (
            all(rows)
            and len(rows[0]) > 1
            and 2 * (n := sum(len(row) == len(rows[0]) for row in rows)) > len(rows)
        ):
            candidates.append(((n, len(rows[0])), delimiter, rows[0], len(rows) - 1))
    _, delimiter, header, n_rows = max(
        candidates, key=lambda candidate: candidate[0], default=[None] * 4
    )
    return encoding, delimiter, len(candidates) != 1, header, n_rows


def value_of(cell):
    return (cell or "").strip(" ") or None


def is_numeric(value):
    return value is not None and bool(
        re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", value)
    )


def as_integer(value):
    if not is_numeric(value):
        return None
    number = Decimal(value)
    return (
        int(number)
        if -(2**63) <= number < 2**63 and number == number.to_integral_value()
        else None
    )


def cell_class(cell):
    if cell is None:
        return "null"
    if not is_numeric(value_of(cell)):
        return "text"
    return "real" if as_integer(value_of(cell)) is None else "integer"


def parse_datetime(value, with_time):
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}" + (
        "T[0-9]{2}:[0-9]{2}:[0-9]{2}" if with_time else ""
    )
    try:
        return (
            datetime.fromisoformat(value)
            if re.fullmatch(pattern, value) and date.fromisoformat(value[:10])
            else None
        )
    except ValueError:
        return None


@dataclass
class Dataset:
    path: str
    names: list
    fields: dict
    n_malformed: int

    def __post_init__(self):
        self.id = self.path[-13:-4]
        self.portal = self.path.split("/")[0] if "/" in self.path else ""
        self.labels = [(name or "").strip(" ").lower() for name in self.names]
        self.cids = range(len(self.names))
        self.profiled = [cid for cid in self.cids[:10] if self.names[cid] != "{"]
        self.cells = {
            record_no: [at(fields, cid) for cid in self.cids]
            for record_no, fields in self.fields.items()
        }
        self.values = {
            record_no: tuple(map(value_of, cells))
            for record_no, cells in self.cells.items()
        }

    def column(self, cid):
        return [values[cid] for values in self.values.values()]

    def filled(self, cid):
        return [value for value in self.column(cid) if value is not None]


def get_delimiter(path):
    return "\t" if path.endswith(".tsv") else ","


def is_dataset_path(path):
    return bool(
        re.fullmatch(RESOURCE_ID_PATTERN + r"\.[ct]sv", path.rsplit("/", 1)[-1])
    )


def datasets(tables):
    """Parse the dataset records into datasets, sorted by path."""
    parsed_datasets = []
    for path, rows in sorted(
        group_by_key(tables["dataset_records"], lambda row: row["path"]).items()
    ):
        records = {
            row["record_no"]: split(row["record_text"], get_delimiter(path))
            for row in rows
        }
        if is_dataset_path(path) and records.get(0):
            data_records = {
                record_no: records[record_no]
                for record_no in sorted(records)
                if record_no > 0
            }
            valid_records = {
                record_no: fields
                for record_no, fields in data_records.items()
                if fields
            }
            parsed_datasets.append(
                Dataset(
                    path,
                    records[0],
                    valid_records,
                    len(data_records) - len(valid_records),
                )
            )
    return parsed_datasets
