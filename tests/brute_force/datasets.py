"""Reference implementations of the dataset reading, profiling and type inference queries."""

from collections import Counter, defaultdict
from itertools import combinations

from tests.brute_force.terms import (
    as_integer,
    parse_datetime,
    cell_class,
    columns,
    most_common_value,
    datasets,
    get_delimiter,
    is_dataset_path,
    is_numeric,
    split,
    stored,
    value_of,
)

_TYPE_CONVERTERS = {
    "double": lambda value: float(value) if is_numeric(value) else None,
    "date": lambda value: parse_datetime(value, with_time=False),
    "timestamp_ntz": lambda value: parse_datetime(value, with_time=True),
    "string": lambda value: value,
}


def count_type_signatures(dataset):
    rows = dataset.cells.values() if dataset.profiled else []
    return Counter(
        ",".join(cell_class(cells[cid]) for cid in dataset.profiled) for cells in rows
    )


def matches(dataset, resources):
    """Return the matching catalog column for each dataset column, or None where there is no match."""
    declared_columns = (
        columns(resources[dataset.id].value) if dataset.id in resources else []
    )

    def get_aliases(column):
        return [
            name.strip(" ").lower()
            for name in (column.name, column.field_name)
            if name is not None
        ]

    return [
        next(
            (column for column in declared_columns if label in get_aliases(column)),
            None,
        )
        for label in dataset.labels
    ]


def discover_datasets(tables):
    return [
        (d.path, d.portal, d.id, f"vsv_{d.id}", get_delimiter(d.path), d.names)
        for d in datasets(tables)
    ]


def profile_columns(tables):
    return [
        (d.path, f"vsv_{d.id}", d.profiled, [d.names[cid] for cid in d.profiled])
        for d in datasets(tables)
        if d.profiled
    ]


def malformed_records(tables):
    distinct_records = {
        tuple(row.values())
        for row in tables["dataset_records"]
        if is_dataset_path(row["path"])
    }
    return [
        (path, record_no, text)
        for path, record_no, text in distinct_records
        if split(text, get_delimiter(path)) is None
    ]


def map_datasets(tables):
    return [
        (
            d.path,
            d.id,
            f"vsv_{d.id}",
            len(d.names),
            len(d.cells),
            d.n_malformed,
            sum(len(f) != len(d.names) for f in d.fields.values()),
        )
        for d in datasets(tables)
    ]


def dataset_columns(tables):
    return [
        (
            d.path,
            cid,
            f"vsv_{d.id}",
            d.names[cid],
            d.labels.count(d.labels[cid]) > 1,
            cid in d.profiled,
        )
        for d in datasets(tables)
        for cid in d.cids
    ]


def dataset_read(tables):
    return [
        (d.path, record_no, len(d.fields[record_no]), cells)
        for d in datasets(tables)
        for record_no, cells in d.cells.items()
    ]


def dataset_preview(tables):
    return [
        (d.path, record_no, cid, d.names[cid], d.cells[record_no][cid])
        for d in datasets(tables)
        for record_no in list(d.cells)[:3]
        for cid in d.cids
    ]


def dataset_export_tsv(tables):
    def escape_cell(cell):
        if cell is not None and (cell == "" or set(cell) & set('\t"\r\n')):
            return '"' + cell.replace('"', '""') + '"'
        return cell or ""

    return [
        (d.path, record_no, "\t".join(map(escape_cell, cells)))
        for d in datasets(tables)
        for record_no, cells in {0: d.names, **d.cells}.items()
    ]


def number_rows(tables):
    keys = sorted(
        {(row["path"], row["record_no"]) for row in tables["dataset_records"]}
    )
    return [(*key, i) for i, key in enumerate(keys)]


def cell_types(tables):
    return [
        (
            d.path,
            record_no,
            cid,
            cell_class(cell),
            as_integer(value_of(cell)),
            float(cell) if cell_class(cell) == "real" else None,
        )
        for d in datasets(tables)
        for record_no, cells in d.cells.items()
        for cid, cell in enumerate(cells)
    ]


def profile_datasets(tables):
    return [
        (d.path, signature, f"vsv_{d.id}", n)
        for d in datasets(tables)
        for signature, n in count_type_signatures(d).items()
    ]


def type_outliers(tables):
    rows = []
    for d in datasets(tables):
        for cid in d.cids:
            non_numeric = [
                (record_no, value)
                for record_no, value in zip(d.values, d.column(cid))
                if value and not is_numeric(value)
            ]
            if 20 * len(non_numeric) <= len(d.filled(cid)):
                rows += [
                    (d.path, record_no, cid, d.names[cid], value)
                    for record_no, value in non_numeric
                ]
    return rows


def column_statistics(tables):
    rows = []
    for d in datasets(tables):
        for cid in d.cids:
            values = d.filled(cid)
            numbers = [float(value) for value in values if is_numeric(value)]
            counts = (
                len(d.cells),
                len(d.cells) - len(values),
                len(set(values)),
                max(map(len, values), default=None),
            )
            summary = (
                (min(numbers), max(numbers), sum(numbers) / len(numbers))
                if numbers
                else (None, None, None)
            )
            rows.append(
                (
                    d.path,
                    cid,
                    *counts,
                    *most_common_value(Counter(values)),
                    len(numbers),
                    *summary,
                )
            )
    return rows


def approx_frequent_values(tables):
    counts = Counter(
        (d.labels[cid], value)
        for d in datasets(tables)
        for cid in d.cids
        for value in d.filled(cid)
    )
    label_totals = Counter(label for label, _ in counts.elements())
    return [
        (label, value, label_totals[label], n)
        for (label, value), n in counts.items()
        if label and 50 * n >= label_totals[label]
    ]


def header_catalog_match(tables):
    resources, rows = stored(tables), []
    for d in (d for d in datasets(tables) if d.id in resources):
        matched = matches(d, resources)
        for cid, c in enumerate(matched):
            status = (
                "undeclared"
                if c is None
                else "in_place" if c.number == cid + 1 else "moved"
            )
            rows.append(
                (d.path, cid, c and c.number, d.names[cid], c and c.field_name, status)
            )
        unmatched = (c for c in columns(resources[d.id].value) if c not in matched)
        rows += [
            (d.path, None, c.number, None, c.field_name, "missing") for c in unmatched
        ]
    return rows


def declared_type_check(tables):
    parsers = {
        "empty": lambda value: None,
        "integer": as_integer,
        "real": _TYPE_CONVERTERS["double"],
        "date": _TYPE_CONVERTERS["date"],
        "timestamp": _TYPE_CONVERTERS["timestamp_ntz"],
        "text": _TYPE_CONVERTERS["string"],
    }
    expected_types = {"Number": "integer", "Calendar date": "date", "Date": "timestamp"}
    resources, rows = stored(tables), []
    for d in datasets(tables):
        for cid, column in enumerate(matches(d, resources)):
            observed = next(
                name
                for name, parser in parsers.items()
                if all(parser(v) is not None for v in d.filled(cid))
            )
            declared = column and column.data_type
            is_compatible = (
                None
                if declared is None
                else observed in ("empty", expected_types.get(declared, observed))
            )
            rows.append((d.path, cid, observed, declared, is_compatible))
    return rows


def typed_tables_load(tables):
    type_names = {"Number": "double", "Calendar date": "date", "Date": "timestamp_ntz"}
    resources, rows = stored(tables), []
    for d in (d for d in datasets(tables) if d.id in resources):
        types = [
            type_names.get(column and column.data_type, "string")
            for column in matches(d, resources)
        ]
        cast_failures = {
            record_no: [
                cid
                for cid, value in enumerate(values)
                if value and _TYPE_CONVERTERS[types[cid]](value) is None
            ]
            for record_no, values in d.values.items()
        }
        for cid, type_name in enumerate(types):
            loaded = [
                _TYPE_CONVERTERS[type_name](v[cid])
                for record_no, v in d.values.items()
                if v[cid] and not cast_failures[record_no]
            ]
            max_value = max(loaded, default=None)
            max_fields = {"double": (max_value, None), "string": (None, None)}.get(
                type_name, (None, max_value)
            )
            rows.append(
                (
                    d.path,
                    cid,
                    type_name,
                    len(loaded),
                    sum(cid in failed_cids for failed_cids in cast_failures.values()),
                    *max_fields,
                )
            )
    return rows


def dataset_sql_tables(tables):
    def to_typed_value(cell):
        cell_type = cell_class(cell)
        number = value_of(cell) if cell_type in ("integer", "real") else None
        return (
            as_integer(number),
            float(number) if cell_type == "real" else None,
            cell if cell_type == "text" else None,
        )

    def sort_key(value):
        integer, real, text = value
        if integer is not None:
            return 1, float(integer), 0, integer
        return (1, real, 1) if real is not None else (0,) if text is None else (2, text)

    rows = []
    for d in datasets(tables):
        for cid in d.cids:
            counts = Counter(to_typed_value(cells[cid]) for cells in d.cells.values())
            ranked = enumerate(sorted(counts, key=sort_key))
            rows += [
                (d.path, cid, rank, f"vsv_{d.id}", *value, counts[value])
                for rank, value in ranked
            ]
    return rows


def cell_type_rules(tables):
    rows = []
    for d in datasets(tables):
        records_by_item, n = defaultdict(set), len(d.cells)
        for record_no, cells in d.cells.items():
            for item in enumerate(map(cell_class, cells)):
                records_by_item[item].add(record_no)
        frequent_items = sorted(
            item for item, record_nos in records_by_item.items() if len(record_nos) >= 5
        )
        consequents, rules = [
            item for item in frequent_items if 100 * len(records_by_item[item]) < 90 * n
        ], set()
        for antecedent in [
            *combinations(frequent_items, 1),
            *combinations(frequent_items, 2),
        ]:
            matching_records, (cids, classes) = set.intersection(
                *map(records_by_item.get, antecedent)
            ), zip(*antecedent)
            for consequent in consequents:
                support_count = len(matching_records & records_by_item[consequent])
                is_new = consequent[0] not in cids and not any(
                    ((item,), consequent) in rules for item in antecedent
                )
                if (
                    is_new
                    and support_count >= 5
                    and 100 * support_count >= 95 * len(matching_records)
                ):
                    rules.add((antecedent, consequent))
                    rows.append(
                        (
                            d.path,
                            cids,
                            classes,
                            *consequent,
                            len(matching_records),
                            support_count,
                            n,
                            support_count / n,
                            support_count / len(matching_records),
                        )
                    )
    return rows
