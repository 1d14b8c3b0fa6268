"""Small edge-case input tables. All data, including the corrupted files, is synthetic."""

import json
import os
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "domain_lists": {"list_id": pa.int64(), "body": pa.string()},
    "crawl_files": {
        "path": pa.string(),
        "crawl_no": pa.int32(),
        "mtime": pa.int64(),
        "content": pa.binary(),
    },
    "stored_resources": {
        "resource_id": pa.string(),
        "domain": pa.string(),
        "envelope": pa.string(),
    },
    "resource_changes": {
        "change_id": pa.int64(),
        "resource_id": pa.string(),
        "domain": pa.string(),
        "change_type": pa.string(),
        "changed_at": pa.timestamp("us", "UTC"),
        "envelope": pa.string(),
    },
    "dataset_records": {
        "path": pa.string(),
        "record_no": pa.int64(),
        "record_text": pa.string(),
    },
    "layout_docs": {
        "doc_id": pa.int64(),
        "resource_id": pa.string(),
        "layout_xml": pa.string(),
    },
    "codebook_docs": {
        "doc_id": pa.int64(),
        "resource_id": pa.string(),
        "layout_xml": pa.string(),
    },
    "dataset_editions": {
        "path": pa.string(),
        "edition_no": pa.int32(),
        "record_no": pa.int64(),
        "record_text": pa.string(),
    },
    "notebooks": {"notebook_id": pa.int64(), "body": pa.string()},
    "schema_routes": {"domain": pa.string(), "schema_name": pa.string()},
    "search_requests": {
        "request_id": pa.int64(),
        "query_text": pa.string(),
        "excluded_text": pa.string(),
    },
}

HOME = "data.velmarrow.example"
DOMAINS = [HOME, HOME, "b.example", "B.Example", "c.example", "", None]
RESOURCE_IDS = [f"res0-{number:04d}" for number in range(40)]
WORDS = (
    "water WATER Wáter waste_water waterfront sqft (SqFt) 100sqft the the a b a quality Été straße İstanbul ΟΔΟΣ.Α ǿ ø"
    " йод 水道 m² x 𝔘𝔫 🚰 <b>water</b> it's ${env:HOME} back\\slash"
).split() + ["line\nbreak", "", " "]
TIMESTAMPS = [
    "2021-12-01T10:11:12.789+02:00",
    "2021-12-01T10:11:12Z",
    "2021-12-01T10:11:12.123456",
    "2021-12-01T23:59-0530",
    "2021-12-01T10:11",
    "1969-12-31T23:59:59.500Z",
    "2020-02-29",
    "2021-02-29",
    "2021-12-01T25:00:00Z",
    "2021-12",
    "2021",
    "2021-12-01\n",
    "10:11:12",
    "today",
    "",
    None,
]
DATA_TYPES = [
    "Text",
    "Number",
    "Number",
    "Calendar date",
    "Date",
    "URL",
    "number",
    "Point",
    "",
    None,
]
COLUMN_NAMES = [
    "Parcel ID",
    "parcel id",
    " Fee ",
    "Filed On",
    "Logged At",
    "Roof Cost",
    "Été",
    "x" * 99,
    "",
    "?",
    None,
]
CELL_VALUES = (
    "12 -3 007 +8 1.0 5. .5 .0 -0 1e3 2.5E-2 100e-2 0e999999 1e18 1e19 1e-400 9223372036854775807 9223372036854775808"
    " -9223372036854775808 -9223372036854775809 9223372036854775807.0 922337203685477580.7e1 0.9999999999999999999"
    " 99999999999999999999 1d NaN Infinity 0x1F 1,200 12-14 . + e3 1e ١٢ 2020-02-29 2021-02-29 2020-1-1 0000-01-01"
    ' 2020-01-01T10:11:12 2020-01-01T24:00:00 null \\N \\ 🚰 ￮ a"b " ""'
).split() + [
    None,
    "",
    " ",
    " 12 ",
    "12\n",
    "\t12",
    "a\r\nb",
    "0" * 50 + "1",
    "1." + "0" * 50 + "1",
    "x" * 30_000,
]


def write_tables(tables, folder):
    """Write each input table, given as a list of row dicts, to a Parquet file in ``folder``."""
    for name, columns in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(columns)),
            f"{folder}/{name}.parquet",
        )


def write_files(folder, contents, mtime=None):
    """Write a mapping of relative paths to bytes under ``folder`` and return the folder path as a string."""
    for path, content in contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
        if mtime is not None:
            os.utime(folder / path, (mtime, mtime))
    return str(folder)


def rows(table, *tuples):
    return [dict(zip(SCHEMAS[table], values, strict=True)) for values in tuples]


def envelope(resource_id, domain=HOME, columns=(), **resource_fields):
    """Build a well-formed resource envelope. ``columns`` holds ``(name, data type, description)`` tuples."""
    names, types, descriptions = zip(*columns) if columns else ((), (), ())
    resource = {
        "id": resource_id,
        "columns_name": list(names),
        "columns_field_name": [
            name and name.lower().replace(" ", "_") for name in names
        ],
        "columns_datatype": list(types),
        "columns_description": list(descriptions),
    }
    return {"resource": resource | resource_fields, "metadata": {"domain": domain}}


def make_catalog_file(*envelopes):
    return json.dumps({"results": envelopes}).encode()


def record_text(cells, delimiter):
    def format_cell(cell):
        if cell is not None and (
            cell == "" or cell.startswith('"') or set(cell) & {delimiter, "\r", "\n"}
        ):
            return '"' + cell.replace('"', '""') + '"'
        return cell or ""

    return delimiter.join(
        format_cell(cell if cell is None else str(cell)) for cell in cells
    )


def records(path, *lines):
    """Build the ``dataset_records`` rows for one file. Each line is either a list of cells or raw text."""
    delimiter = "\t" if path.endswith(".tsv") else ","
    texts = (
        line if isinstance(line, str) else record_text(line, delimiter)
        for line in lines
    )
    return rows(
        "dataset_records",
        *((path, record_no, text) for record_no, text in enumerate(texts)),
    )


def _random_text(rng):
    return (
        None
        if rng.random() < 0.1
        else rng.choice([" ", "-", ", "]).join(rng.choices(WORDS, k=rng.randrange(9)))
    )


def _with_missing_fields(rng, fields):
    return {
        name: None if rng.random() < 0.04 else value
        for name, value in fields.items()
        if rng.random() > 0.04
    }


def _random_envelope(rng, resource_id):
    n_columns = rng.randrange(6)

    def make_ragged_list(factory):
        return [
            factory()
            for _ in range(max(0, n_columns + rng.choice([0, 0, 0, 0, -1, 1])))
        ]

    views = {
        f"page_views_{period}": rng.choice([0, 5, 5, 77, 2**40])
        for period in ("last_week", "last_month", "total")
    }
    resource = {
        "id": resource_id,
        **{
            name: _random_text(rng)
            for name in ("name", "description", "attribution", "type", "blob_mime_type")
        },
        **{
            name: rng.choice(TIMESTAMPS)
            for name in (
                "updatedAt",
                "createdAt",
                "metadata_updated_at",
                "data_updated_at",
            )
        },
        "page_views": _with_missing_fields(rng, views),
        "columns_name": make_ragged_list(lambda: rng.choice(COLUMN_NAMES)),
        "columns_field_name": make_ragged_list(
            lambda: rng.choice([*COLUMN_NAMES, *COLUMN_NAMES, "é" * 100])
        ),
        "columns_datatype": make_ragged_list(lambda: rng.choice(DATA_TYPES)),
        "columns_description": make_ragged_list(lambda: _random_text(rng)),
    }
    classification = {
        name: rng.choices(["parks", "Parks", " é", None], k=rng.randrange(4))
        for name in ("categories", "domain_tags")
    }
    fields = {
        "resource": _with_missing_fields(rng, resource),
        "classification": _with_missing_fields(rng, classification),
        "metadata": {"domain": rng.choice(DOMAINS)},
        "owner": {"id": "u1", "rating": 1.5, "page_views": rng.randrange(2)},
        "creator": {},
        "permalink": f"https://{HOME}/d/{resource_id}",
    }
    return _with_missing_fields(rng, fields)


def _to_random_format_json(rng, value):
    return json.dumps(
        value,
        indent=rng.choice([None, 1]),
        sort_keys=rng.random() < 0.5,
        ensure_ascii=rng.random() < 0.5,
    )


def _revise_envelope(rng, resource_id, original):
    revised = json.loads(json.dumps(original))
    draw = rng.random()
    if draw < 0.2 or not revised.get("resource"):
        return _random_envelope(rng, resource_id)
    if draw < 0.5:
        revised["resource"]["page_views"] = rng.choice(
            [None, {"page_views_total": rng.randrange(100)}]
        )
    elif draw < 0.6:
        revised["resource"].pop("page_views", None)
    elif draw < 0.7:
        revised["link"] = None
    return revised


def _generate_crawl_files(rng, envelopes):
    valid = make_catalog_file(
        envelope("only-here", columns=[("Use", "Text", "Waste water")])
    )
    malformed = [
        None,
        b"",
        b" ",
        b"\xff" + valid,
        valid[:-1],
        valid + b"}",
        valid + valid,
        valid + b', "a": 1',
        b"<html>",
    ]
    malformed += [
        b"\xef\xbb\xbf" + valid,
        b"{'results': []}",
        b'{"results": [NaN]}',
        b"[" + valid + b"]",
        b"null",
        b"7",
    ]
    malformed += [
        b'{"results": {}}',
        b'{"results": null}',
        b'{"results": []}',
        b'{"results": [null, 3, "x", [], {}]}',
    ]
    files = []
    for crawl_no in (1, 2, 5, 9):
        envelopes = {
            key: _revise_envelope(rng, key, previous)
            for key, previous in envelopes.items()
        }
        paths = [
            f"{HOME}/{HOME}.json",
            f"{HOME}.json",
            "b.example/b.example.json",
            "x/y/c.example.json",
            "Page 2.JSON",
        ]
        paths += [
            "x/ABCD-1234.json",
            "x/abcd-1234.JSON",
            "x/MetaData/a.json",
            "x/a.json.part",
            "é/.json",
        ]
        for path in paths:
            entries = rng.choices([*envelopes.values(), None, 7, envelope("")], k=14)
            mtime = rng.choice([0, 10, 20, 20, 30, 40, crawl_no * 10, crawl_no * 10])
            files.append(
                (
                    path,
                    crawl_no,
                    mtime,
                    _to_random_format_json(rng, {"results": entries}).encode(),
                )
            )
        for index, content in enumerate(malformed):
            if crawl_no == 9 and index or rng.random() < 0.7:
                content = content if crawl_no == 9 else rng.choice([content, valid])
                files.append(
                    (f"bad/{index}.json", crawl_no, rng.randrange(1, 4), content)
                )
    files += [
        ("gone.json", 5, 1, valid),
        ("d.example.json", 9, 3, None),
        ("e.example.json", 9, -1, valid[:9]),
    ]
    return rows("crawl_files", *files, *rng.sample(files, 30))


def _generate_resource_changes(rng):
    changes = []
    for change_id in rng.sample(range(-70, 400), 90):
        resource_id = rng.choice([*RESOURCE_IDS[20:], *RESOURCE_IDS[20:21] * 9])
        change_type = rng.choice(["insert", "update", "delete", "DELETE"])
        changed_at = datetime(2024, 2, 1, tzinfo=UTC) + timedelta(
            hours=12 * rng.randrange(6), microseconds=-rng.randrange(2)
        )
        body = (
            None
            if rng.random() < 0.2
            else _to_random_format_json(rng, _random_envelope(rng, resource_id))
        )
        changes.append(
            (change_id, resource_id, rng.choice(DOMAINS), change_type, changed_at, body)
        )
    return rows("resource_changes", *changes, *rng.sample(changes, 20))


def _generate_related_datasets(rng, path_prefix, resource_ids):
    def make_case_row(case_no):
        district = rng.randrange(4)
        parcel = rng.choice([*range(60), None, 999])
        name = "Quay " if rng.random() < 0.01 else f"District {district}"
        return [
            f"C{case_no}",
            parcel,
            district or None,
            name,
            f"L{case_no % 12}",
            f"Firm {case_no % 12}",
            case_no // 12,
        ]

    case_header = [
        "Case",
        " PARCEL id ",
        "District Code",
        "District Name",
        "Licence No",
        "Firm Name",
        "Visit",
    ]
    cases = [make_case_row(case_no) for case_no in range(130)]
    parcels = [
        [parcel, f"L{parcel % 12}", f"{parcel}.5", "2020-02-29"] for parcel in range(60)
    ]
    parcel_header = ["Parcel ID", "Licence No", "Fee", "Filed On"]
    all_records = [
        *records(f"{path_prefix}{resource_ids[0]}.csv", case_header, *cases),
        *records(
            f"{path_prefix}{resource_ids[1]}.tsv",
            [name.upper() for name in case_header],
            *reversed(cases),
        ),
        *records(
            f"{path_prefix}{resource_ids[2]}.csv", case_header, *cases[40:], *cases[-3:]
        ),
        *records(f"{path_prefix}{resource_ids[3]}.csv", parcel_header, *parcels),
        *records(f"{path_prefix}{resource_ids[3]}.tsv", parcel_header, *parcels),
        *records(
            f"{path_prefix}{resource_ids[4]}.csv",
            parcel_header,
            *parcels[5:],
            [70, "L1", "free", "2020-02-30"],
        ),
        *records(
            f"{path_prefix}firm-list.csv",
            ["Licence No", "Next"],
            *([f"L{n}", f"k0-{n}"] for n in range(12)),
        ),
    ]
    for hop in range(3):
        all_records += records(
            f"{path_prefix}link-{3 - hop:04d}.csv",
            ["Key", "Next"],
            *([f"k{hop}-{n}", f"k{hop + 1}-{n}"] for n in range(12)),
        )
    return all_records


def _generate_dataset_records(rng):
    raw_lines = [
        '"open',
        '"a"b,c',
        'a,"',
        '"a" ,b',
        ' "a",b"',
        "",
        ",",
        '""',
        '"""",""","',
        "a,b,c,d,e",
    ]
    all_records = [
        *_generate_related_datasets(rng, f"{HOME}/", RESOURCE_IDS),
        *_generate_related_datasets(rng, "", RESOURCE_IDS[2:]),
        *records(
            f"é x/{RESOURCE_IDS[8]}.csv",
            ["Fee", "Note"],
            *([cell, 1] for cell in CELL_VALUES),
        ),
        *records(
            f"é x/{RESOURCE_IDS[9]}.tsv",
            [f"c{cid}" for cid in range(len(CELL_VALUES))],
            CELL_VALUES,
            CELL_VALUES[:4],
        ),
        *records(f"b/{RESOURCE_IDS[10]}.csv", ["a", None, "", "A ", "{"], *raw_lines),
        *records(
            f"b/{RESOURCE_IDS[11]}.tsv",
            ["a", "b"],
            *(text.replace(",", "\t") for text in raw_lines),
            *raw_lines,
        ),
        *records("b/head-only.csv", ["Parcel ID"]),
        *records("b/head-less.csv", ["a"], [1])[1:],
        *records("b/head-torn.csv", '"a', [1]),
        *(
            row
            for name in ("json-err1", "json-err2")
            for row in records(f"b/{name}.csv", "{", '  "error": true', "}")
        ),
        *(
            row
            for name in ("ABCD-1234.csv", "xabcd-1234.csv", "abcd-1234.csv.bak")
            for row in records(f"b/{name}", "a", "1")
        ),
        *rows(
            "dataset_records",
            *(
                ("b/gaps-gaps.csv", record_no, "1,2")
                for record_no in (-65, -1, 0, 63, 64, 5000, 2**62)
            ),
        ),
    ]
    for resource_id in RESOURCE_IDS[12:20]:
        header = rng.choices(COLUMN_NAMES, k=rng.choice([1, 3, 12]))
        pools = [rng.choices(CELL_VALUES[:-1], k=rng.randrange(1, 4)) for _ in header]
        all_records += records(
            f"c/{resource_id}.csv",
            header,
            *([rng.choice(pool) for pool in pools] for _ in range(rng.randrange(12))),
        )
    all_records += rng.sample(all_records, 200) + all_records[5:6] * 300
    rng.shuffle(all_records)
    key_rows = [[f"Ké🚰{n}", n % 3, "x"] for n in range(100)]
    typo_rows = [
        [key, 1, "y"]
        for key in ("KÉ🚰7", "K🚰é8", "Ké🚰", "Ké🚰1x", "Ké🚰 55", "far away", "Ké🚰1x")
    ]
    header = ["Key", "Kind", "kind"]
    all_records += records("s/keys-list.csv", header, *key_rows)
    all_records += records(
        "s/spot-list.csv", "Lon, lat", "179.999,0", "-179.999,0", "8,91", "x,0"
    )
    all_records += records(
        "t/geom-list.tsv",
        "shape",
        "POINT (180 0)",
        "POINT (180 0)",
        "POINT (0 -90)",
        "POINT(1 2)",
    )
    return all_records + records(
        "s/slip-list.csv", header, *key_rows, key_rows[16], *typo_rows
    )


def _generate_layout_docs(rng):
    def make_attributes(**pools):
        return "".join(
            f' {name}="{rng.choice(pool)}"'
            for name, pool in pools.items()
            if rng.random() > 0.1
        )

    def make_page():
        sizes = ["12", "9.5", "nan", ""]
        offsets = ["10", "12.5", "13", "16", "19.01", "40", "-5", "nan"]
        payloads = [
            "Roof <b>co</b>st &amp; <i>use</i>",
            "roof_cost",
            " PARCEL id ",
            "",
            " ",
            'a\t"b"\nc&#13;&#10;d&#13;',
            "été",
        ]
        payloads += [
            "<![CDATA[<b>fee</b>]]><!-- note -->",
            '"',
            "\\",
            "#1",
            "null",
            "filed",
            "on",
        ]
        fonts = (
            make_attributes(
                id="012", size=sizes, family=["A &amp; B", "", "x&#9;y"], color=["#aB0"]
            )
            for _ in range(rng.randrange(3))
        )
        boxes = (
            f"<text{make_attributes(top=offsets, left=offsets, width=sizes, height=sizes, font='0123')}>"
            f"{rng.choice(payloads)}</text>"
            for _ in range(rng.randrange(14))
        )
        page_attributes = make_attributes(
            number=["1", "2", "2", "iv", "1.5"],
            position=["absolute", ""],
            top=offsets,
            height=sizes,
            width=sizes,
        )
        return f"<page{page_attributes}>{''.join(f'<fontspec{font}/>' for font in fonts)}{''.join(boxes)}</page>"

    prologs = [
        "",
        '<?xml version="1.0" encoding="ISO-8859-1"?>\n<!DOCTYPE pdf2xml SYSTEM "absent.dtd">',
    ]
    docs = [
        f"{rng.choice(prologs)}<pdf2xml>{''.join(make_page() for _ in range(rng.randrange(4)))}</pdf2xml>"
        for _ in range(24)
    ]
    docs += [
        None,
        "",
        docs[0],
        docs[1][:-3],
        "<pdf2xml><page><text><b>a</text></page></pdf2xml>",
        "<html/>",
    ]
    return rows(
        "layout_docs",
        *(
            (doc_id, rng.choice([*RESOURCE_IDS[:12], None, "none-such"]), doc)
            for doc_id, doc in enumerate(docs)
        ),
    )


def _generate_codebook_docs(rng):
    def make_page():
        codes = rng.choice(
            [
                [f"L{n}" for n in range(14)],
                ["1", "2", "3", "07"],
                ["none", "l1", "such"],
            ]
        )
        noise_lines = [
            ["Codes"],
            ["Page 2"],
            ["Page 2"],
            ["page 2"],
            ["a", "b", "c"],
            ["Page 1", "of two"],
        ]
        lines = (
            (
                rng.choice(noise_lines)
                if rng.random() < 0.25
                else [f" {rng.choice(codes)}", f"means {n}"]
            )
            for n in range(rng.randrange(12))
        )
        boxes = (
            f'<text top="{9 * n + rng.randrange(3)}" left="{left}">{text}</text>'
            for n, line in enumerate(lines)
            for left, text in enumerate(line)
        )
        return f"<page>{''.join(boxes)}</page>"

    docs = [f"<pdf2xml>{make_page()}{make_page()}</pdf2xml>" for _ in range(20)] + [
        None,
        "<pdf2xml>",
    ]
    return rows(
        "codebook_docs",
        *(
            (n, rng.choice([*RESOURCE_IDS[:6], None]), doc)
            for n, doc in enumerate(docs)
        ),
    )


def _generate_dataset_editions(rng):
    all_records = []
    for path in [
        *(f"p/{resource_id}.csv" for resource_id in RESOURCE_IDS[:8]),
        f"{RESOURCE_IDS[0]}.tsv",
        "p/notes.csv",
    ]:
        header = rng.choices(
            [*COLUMN_NAMES, "a", "b", "c", "d", "e", "f"], k=rng.choice([1, 4, 13])
        )
        pools = [rng.choice([["x"], [None, " 1", "1", "2"], range(40)]) for _ in header]
        lines = [
            [rng.choice(pool) for pool in pools]
            for _ in range(rng.choice([0, 1, 20, 20]))
        ]
        for edition_no in sorted(rng.sample(range(-1, 12), 4)):
            lines = [
                [
                    rng.choice(p) if rng.random() < 0.03 else c
                    for c, p in zip(line, pools)
                ]
                for line in lines
            ]
            column_order = rng.sample(
                range(len(header)), max(1, len(header) - rng.randrange(2))
            )
            shuffled = rng.sample(lines, len(lines))[rng.randrange(2) :]
            file_lines = [
                [line[cid] for cid in column_order] for line in [header, *shuffled]
            ]
            file_lines = rng.choice(
                [
                    file_lines,
                    file_lines,
                    [*file_lines, '"torn', "", file_lines[-1]],
                    file_lines,
                    ["{", "}"],
                ]
            )
            all_records += [
                record | {"edition_no": edition_no}
                for record in records(path, *file_lines)[rng.random() < 0.1 :]
            ]
    return all_records + rng.sample(all_records, 20)


def _generate_notebooks(rng):
    def make_link():
        resource_id = rng.choice(
            [
                *RESOURCE_IDS,
                "json-err1",
                "head-only",
                "user-tips",
                "RES0-0001",
                "too-short",
                "é🚰..-a%20",
            ]
        )
        base_url = rng.choice(
            [
                f"https://{HOME}/d/",
                "http://me@B.EXAMPLE:8080/",
                "//c.example/a//",
                "../d/",
                "",
                "/browse?q=/",
            ]
        )
        suffix = rng.choice(
            ["", "", "/", "?a=b/c", "#x/y", "/data", ' "a title"', " x"]
        )
        prefix = rng.choice(["", "", "", "!", "[draft] ", "["])
        label = rng.choice(["", "a (b)", "**é**"])
        return f"{prefix}[{label}]({base_url}{resource_id}{suffix})"

    def make_notebook():
        text = rng.choice([" ", "\n"]).join(
            make_link() for _ in range(rng.randrange(12))
        )
        source = rng.choice([text, [text[:17], text[17:]]])
        return json.dumps(
            {
                "cells": [
                    {"cell_type": "code", "source": source},
                    {"source": make_link()},
                ]
            }
        )

    bodies = [make_notebook() for _ in range(30)]
    bodies += [
        None,
        bodies[0],
        bodies[1][:-1],
        bodies[2] + "x",
        "{}",
        '{"cells": []}',
        '{"cells": [null]}',
        '{"cells": [{}]}',
    ]
    bodies.append(json.dumps({"cells": [{"source": '["[a](res0", "-0001)"]'}]}))
    return rows("notebooks", *enumerate(bodies))


def generate_edge_case_tables(seed):
    """Generate all input tables from ``seed``, as lists of row dicts keyed by table name."""
    rng = random.Random(seed)
    envelopes = {key: _random_envelope(rng, key) for key in RESOURCE_IDS}
    for key in RESOURCE_IDS[3:5]:
        envelopes[key] = envelope(
            key,
            columns=[
                ("Parcel ID", "Number", ""),
                ("Filed On", "Calendar date", "d"),
                ("Fee", "Number", "f"),
            ],
        )
    stored = [
        (key, rng.choice(DOMAINS), _to_random_format_json(rng, envelopes[key]))
        for key in RESOURCE_IDS[:32]
    ]
    invalid = [
        "",
        "null",
        "[]",
        '{"resource": {}}',
        stored[3][2][:-1],
        stored[3][2] + " x",
    ]
    stored += [(key, HOME, text) for key, text in zip(RESOURCE_IDS[32:], invalid)]
    listings = [
        {
            "domain": rng.choice([*DOMAINS, "d.example", "e.example"]),
            "count": rng.choice([None, 0, 3, 5]),
        }
        for _ in range(30)
    ]
    list_bodies = [
        json.dumps({"results": listings[start : start + 6] + [None]})
        for start in range(0, 30, 6)
    ]
    searches = [(_random_text(rng), None) for _ in range(4)] + [
        (word, rng.choice([None, "", "sqft", "a b"])) for word in WORDS
    ]
    searches += [
        ("a a", None),
        ("a b", None),
        ("the the", None),
        ("water qual", None),
        (None, "water"),
        ("w", None),
    ]
    return {
        "domain_lists": rows(
            "domain_lists",
            *zip(
                [4, 2, 9, -1, 3, 5, 6, 7],
                [*list_bodies, None, list_bodies[0][:-2], "{}"],
            ),
        ),
        "crawl_files": _generate_crawl_files(rng, envelopes),
        "stored_resources": rows("stored_resources", *stored),
        "resource_changes": _generate_resource_changes(rng),
        "dataset_records": _generate_dataset_records(rng),
        "layout_docs": _generate_layout_docs(rng),
        "notebooks": _generate_notebooks(rng),
        "schema_routes": rows(
            "schema_routes", (HOME, "home"), ("b.example", "North-Shore"), ("", "home")
        ),
        "search_requests": rows(
            "search_requests",
            *((request_id, *texts) for request_id, texts in enumerate(searches)),
        ),
        "codebook_docs": _generate_codebook_docs(rng),
        "dataset_editions": _generate_dataset_editions(rng),
    }
