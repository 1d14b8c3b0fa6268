"""Brute-force reference implementations of manifests, loads, crawl comparisons and integrity checks."""

import json
from collections import Counter, defaultdict
from itertools import pairwise

from tests.brute_force.terms import (
    COLUMN_ARRAY_FIELDS,
    array,
    changes,
    columns,
    group_files_by_crawl,
    get_latest_crawl_files,
    datasets,
    entries,
    parse_file_entries,
    first_entries,
    group_by_key,
    highlight,
    parse_utc_timestamp,
    is_catalog_path,
    get_domain_listings,
    member,
    parse,
    sha1,
    stored,
    parse_strict_json,
    tokens,
)
from tests.comparing import Json

TIMESTAMP_FIELDS = ("updatedAt", "createdAt", "metadata_updated_at", "data_updated_at")


def _is_complete(column):
    return None not in (column.data_type, column.name, column.description)


def _drop_page_views(envelope):
    envelope = json.loads(json.dumps(envelope))
    if isinstance(member(envelope, "resource"), dict):
        envelope["resource"].pop("page_views", None)
    return envelope


def _get_loaded_entries(tables):
    return first_entries(
        entries(file for file in get_latest_crawl_files(tables) if file["mtime"] > 0)
    )


def read_domain_list(tables):
    return [
        (row["list_id"], pos, member(item, "domain"), member(item, "count"))
        for row in tables["domain_lists"]
        for pos, item in enumerate(array(parse(row["body"]), "results"))
    ]


def catalog_manifest(tables):
    counts = {
        domain: count
        for domain, count in get_domain_listings(tables)
        if domain and (count or 0) > 0
    }
    url_template = "https://catalog.example/api/catalog/v1?domains={}&offset=0&limit={}"
    return [
        (domain, n, url_template.format(domain, n), f"{domain}/{domain}.json")
        for domain, n in counts.items()
    ]


def catalog_blob_upsert(tables):
    blobs = {}
    for crawl_no, files in group_files_by_crawl(tables).items():
        for file in files:
            mtime, checksum = blobs.get(file["path"], (0, None))[:2]
            should_read = (
                is_catalog_path(file["path"])
                and file["mtime"] > mtime
                and file["content"] is not None
            )
            if should_read and sha1(file["content"]) != checksum:
                blobs[file["path"]] = (
                    file["mtime"],
                    sha1(file["content"]),
                    len(file["content"]),
                    crawl_no,
                )
    return [(path, *row) for path, row in blobs.items()]


def catalog_load(tables):
    return [
        (
            entry.id,
            entry.domain,
            *(
                member(entry.value, path)
                for path in ("resource.name", "resource.description", "permalink")
            ),
            *(
                Json(member(entry.value, field))
                for field in (
                    "metadata",
                    "classification",
                    "owner",
                    "creator",
                    "resource",
                )
            ),
            sum(map(_is_complete, columns(entry.value))),
            sum(not _is_complete(column) for column in columns(entry.value)),
        )
        for entry in _get_loaded_entries(tables).values()
    ]


def catalog_load_and_search(tables):
    hits = [
        (
            resource_id,
            c.number,
            member(entry.value, "resource.name"),
            c.field_name,
            c.name,
            c.description,
        )
        for resource_id, entry in sorted(_get_loaded_entries(tables).items())
        for c in columns(entry.value)
        if _is_complete(c) and "water" in tokens(c.description)
    ]
    return [(*hit, highlight(hit[-1], "water")) for hit in hits[:100]]


def _get_latest_payloads(tables):
    readable_files = [
        file for file in get_latest_crawl_files(tables) if file["content"] is not None
    ]
    files_by_name = group_by_key(
        readable_files, lambda file: file["path"].rsplit("/", 1)[-1]
    )
    return {
        domain: min(
            files_by_name[f"{domain}.json"],
            key=lambda file: (-file["mtime"], file["path"]),
        )
        for domain, count in get_domain_listings(tables)
        if domain is not None and (count or 0) > 0 and files_by_name[f"{domain}.json"]
    }


def domain_payloads(tables):
    return [
        (domain, file["path"], file["mtime"], sha1(file["content"]))
        for domain, file in _get_latest_payloads(tables).items()
    ]


def valid_json(tables):
    return [
        (
            file["path"],
            crawl_no,
            _file_status(file["content"])[0] in ("ok", "no_results"),
        )
        for crawl_no, files in group_files_by_crawl(tables).items()
        for file in files
        if is_catalog_path(file["path"])
    ]


def distinct_domains(tables):
    return [
        (domain,)
        for domain in {entry.domain for entry in entries(tables["crawl_files"])}
        - {None}
    ]


def shred_envelopes(tables):
    return [
        (
            entry.domain,
            entry.id,
            member(entry.value, "resource.name"),
            member(entry.value, "permalink"),
            Json(member(entry.value, "metadata")),
            Json(entry.value),
        )
        for entry in first_entries(entries(get_latest_crawl_files(tables))).values()
    ]


def catalog_quarantine(tables):
    loaded, rows = _get_loaded_entries(tables), []
    for file in (
        file for file in get_latest_crawl_files(tables) if is_catalog_path(file["path"])
    ):
        status = (
            "unreadable"
            if file["content"] is None
            else _file_status(file["content"])[0]
        )
        if file["mtime"] <= 0:
            status = "no_mtime"
        if status != "ok":
            rows.append(("file", file["path"], None, None, None, status))
            continue
        for entry in (
            entry for entry in parse_file_entries(file) if entry != loaded.get(entry.id)
        ):
            rows.append(
                (
                    "entry",
                    entry.path,
                    entry.pos,
                    entry.id,
                    None,
                    "missing_id" if entry.id is None else "repeated_id",
                )
            )
    for entry in loaded.values():
        for column in (
            column for column in columns(entry.value) if not _is_complete(column)
        ):
            missing = next(
                name
                for name in ("data_type", "name", "description")
                if getattr(column, name) is None
            )
            rows.append(
                (
                    "column",
                    entry.path,
                    entry.pos,
                    entry.id,
                    column.number,
                    f"missing_{missing}",
                )
            )
    return rows


def catalog_load_listed(tables):
    payloads = _get_latest_payloads(tables)
    listed_entries = [
        entry
        for file in payloads.values()
        for entry in parse_file_entries(file)
        if entry.domain in (None, *payloads)
    ]
    return [
        (
            entry.id,
            column.number,
            entry.domain,
            member(entry.value, "resource.name"),
            *column[1:],
        )
        for entry in first_entries(listed_entries).values()
        for column in columns(entry.value)[
            : min(
                len(array(entry.value, f"resource.{name}"))
                for name in COLUMN_ARRAY_FIELDS
            )
        ]
        if _is_complete(column)
    ]


def catalog_upsert(tables):
    existing = stored(tables)
    incoming = first_entries(entries(get_latest_crawl_files(tables)))
    rows = []
    for resource_id in {*existing, *incoming}:
        if resource_id not in incoming:
            action, record = "kept", existing[resource_id]
        elif resource_id not in existing:
            action, record = "inserted", incoming[resource_id]
        elif _drop_page_views(existing[resource_id].value) == _drop_page_views(
            incoming[resource_id].value
        ):
            action, record = "unchanged", existing[resource_id]
        else:
            action, record = "updated", incoming[resource_id]
        name, views = (
            member(record.value, f"resource.{path}")
            for path in ("name", "page_views.page_views_total")
        )
        rows.append(
            (
                resource_id,
                action,
                record.domain,
                name,
                views,
                len(columns(record.value)),
            )
        )
    return rows


def catalog_backup(tables):
    schemas = {
        "stored_resources": ["resource_id", "domain", "envelope"],
        "resource_changes": [
            "change_id",
            "resource_id",
            "domain",
            "change_type",
            "changed_at",
            "envelope",
        ],
        "schema_routes": ["domain", "schema_name"],
    }
    cells = {
        table: [cell for row in tables[table] for cell in row.values()]
        for table in schemas
    }
    text_bytes = {
        table: sum(len(cell.encode()) for cell in cells[table] if isinstance(cell, str))
        for table in schemas
    }
    return [
        (
            table,
            schemas[table],
            len(tables[table]),
            cells[table].count(None),
            text_bytes[table],
        )
        for table in schemas
    ]


def resource_summary(tables):
    def get_truncated_timestamp(entry, field):
        timestamp = parse_utc_timestamp(member(entry.value, f"resource.{field}"))
        return timestamp and timestamp.replace(microsecond=0)

    return [
        (
            entry.id,
            entry.domain,
            *(get_truncated_timestamp(entry, field) for field in TIMESTAMP_FIELDS),
            member(entry.value, "resource.name"),
            member(entry.value, "permalink"),
        )
        for entry in entries(get_latest_crawl_files(tables))
        if entry.domain is not None
    ]


def _file_status(content):
    if not content:
        return "empty", None
    try:
        results = member(parse_strict_json(content), "results")
    except UnicodeDecodeError:
        return "bad_encoding", None
    except ValueError:
        return "bad_json", None
    return ("ok", len(results)) if isinstance(results, list) else ("no_results", None)


def catalog_file_audit(tables):
    rows = []
    for file in get_latest_crawl_files(tables):
        path = file["path"]
        mtime = file["mtime"]
        content = file["content"]
        if not is_catalog_path(path) or content is None:
            rows.append(
                (
                    path,
                    mtime,
                    "unreadable" if is_catalog_path(path) else "ignored",
                    None,
                    None,
                    None,
                )
            )
        else:
            status, n_entries = _file_status(content)
            rows.append((path, mtime, status, len(content), sha1(content), n_entries))
    return rows


def changed_files(tables):
    before, after = (
        {file["path"]: file for file in files}
        for files in [[], [], *group_files_by_crawl(tables).values()][-2:]
    )
    rows = []
    for path in filter(is_catalog_path, {*before, *after}):
        old = before.get(path, {})
        new = after.get(path, {})
        if not old or not new:
            change = "gone" if old else "added"
        elif None in (old["content"], new["content"]):
            change = "unreadable"
        else:
            change = "same" if old["content"] == new["content"] else "rewritten"
        rows.append(
            (
                path,
                old.get("mtime"),
                new.get("mtime"),
                bool(new) and new["mtime"] > old.get("mtime", 0),
                change,
            )
        )
    return rows


def catalog_real_changes(tables):
    """Classify each resource's change per crawl. The last column holds the document in place of its checksum."""
    last_seen, rows = {}, []
    for crawl_no, files in group_files_by_crawl(tables).items():
        for resource_id, entry in first_entries(entries(files)).items():
            if resource_id not in last_seen:
                status = "new"
            elif last_seen[resource_id] == entry.value:
                status = "same"
            else:
                status = (
                    "views_only"
                    if _drop_page_views(last_seen[resource_id])
                    == _drop_page_views(entry.value)
                    else "changed"
                )
            last_seen[resource_id] = entry.value
            rows.append((resource_id, crawl_no, status, _drop_page_views(entry.value)))
    return rows


def page_view_growth(tables):
    previous_totals, deltas = {}, []
    for crawl_no, files in group_files_by_crawl(tables).items():
        for resource_id, entry in first_entries(entries(files)).items():
            total = member(entry.value, "resource.page_views.page_views_total")
            if total is not None:
                if resource_id in previous_totals:
                    deltas.append(
                        (entry.domain, crawl_no, total - previous_totals[resource_id])
                    )
                previous_totals[resource_id] = total
    return [
        (
            *key,
            len(group),
            sum(delta[2] < 0 for delta in group),
            sum(max(delta[2], 0) for delta in group),
        )
        for key, group in group_by_key(deltas, lambda delta: delta[:2]).items()
    ]


def harvest_coverage(tables):
    listed_counts = dict(get_domain_listings(tables))
    entries_by_domain = group_by_key(
        entries(get_latest_crawl_files(tables)), lambda entry: entry.domain
    )
    rows = []
    for domain in {*listed_counts, *entries_by_domain} - {None}:
        count = listed_counts.get(domain)
        n_ids = len({entry.id for entry in entries_by_domain[domain]} - {None})
        status = (
            "unknown"
            if count is None
            else ["complete", "surplus", "short"][(n_ids > count) - (n_ids < count)]
        )
        rows.append((domain, count, len(entries_by_domain[domain]), n_ids, status))
    return rows


def schema_drift(tables):
    old_resources, rows = stored(tables), []
    for resource_id, entry in first_entries(
        entries(get_latest_crawl_files(tables))
    ).items():
        if resource_id in old_resources:
            old_schema, new_schema = (
                {c.field_name: c for c in reversed(columns(version.value))}
                for version in (old_resources[resource_id], entry)
            )
            for name in {*old_schema, *new_schema} - {None}:
                old = old_schema.get(name)
                new = new_schema.get(name)
                if not old or not new or old.data_type != new.data_type:
                    change = "retyped" if old and new else "dropped" if old else "added"
                    rows.append(
                        (
                            resource_id,
                            name,
                            change,
                            old and old.data_type,
                            new and new.data_type,
                            old and old.number,
                            new and new.number,
                        )
                    )
    return rows


def check_primary_keys(tables):
    entries_with_id = [
        entry
        for entry in entries(get_latest_crawl_files(tables))
        if entry.id is not None
    ]
    key_counts = Counter(
        ("domain", domain)
        for domain, _ in get_domain_listings(tables)
        if domain is not None
    )
    key_counts.update(("resource", entry.id) for entry in entries_with_id)
    key_counts.update(
        ("column", f"{entry.id}:{column.number}")
        for entry in entries_with_id
        for column in columns(entry.value)
    )
    return [(*key, n) for key, n in key_counts.items() if n > 1]


def check_foreign_keys(tables):
    constraints = {
        "resource_domain": (
            [row["domain"] for row in tables["stored_resources"]],
            dict(get_domain_listings(tables)),
        ),
        "document_resource": (
            [row["resource_id"] for row in tables["layout_docs"]],
            stored(tables),
        ),
        "dataset_resource": (
            [dataset.id for dataset in datasets(tables)],
            stored(tables),
        ),
    }
    return [
        (name, key, n)
        for name, (child_keys, parent_keys) in constraints.items()
        for key, n in Counter(child_keys).items()
        if key is not None and key not in parent_keys
    ]


def check_required_values(tables):
    latest_entries = entries(get_latest_crawl_files(tables))
    entry_columns = [
        column for entry in latest_entries for column in columns(entry.value)
    ]
    values_by_field = {
        ("resource", "resource_id"): [entry.id for entry in latest_entries],
        ("resource", "resource"): [
            member(entry.value, "resource") for entry in latest_entries
        ],
        **{
            ("column", name): [getattr(c, name) for c in entry_columns]
            for name in ("data_type", "name", "description")
        },
    }
    return [
        (*key, len(values), values.count(None))
        for key, values in values_by_field.items()
    ]


def catalog_lifecycle(tables):
    catalog = {}
    for crawl_index, files in enumerate(group_files_by_crawl(tables).values()):
        for resource_id, entry in first_entries(
            entries(file for file in files if crawl_index or file["mtime"] > 0)
        ).items():
            if resource_id not in catalog or _drop_page_views(
                catalog[resource_id][1]
            ) != _drop_page_views(entry.value):
                catalog[resource_id] = (
                    entry.domain,
                    entry.value,
                    "merge" if crawl_index else "load",
                )
    for change in changes(tables):
        catalog[change["resource_id"]] = (
            change["domain"],
            parse(change["envelope"]),
            "change",
        )
        if change["change_type"] == "delete":
            del catalog[change["resource_id"]]
    rows = []
    for resource_id, (domain, envelope, written_by) in catalog.items():
        name, complete_columns = member(envelope, "resource.name"), list(
            filter(_is_complete, columns(envelope))
        )
        n_matches = (
            tokens(name) + tokens(member(envelope, "resource.description"))
        ).count("water")
        hits = [
            column.number
            for column in complete_columns
            if "water" in tokens(column.description)
        ]
        rows.append(
            (
                resource_id,
                domain,
                name,
                written_by,
                len(complete_columns),
                n_matches,
                hits,
            )
        )
    return rows


def catalog_views_report(tables):
    memberships = [
        (category, tag, entry)
        for entry in _get_loaded_entries(tables).values()
        for category in set(array(entry.value, "classification.categories")) or [None]
        for tag in set(array(entry.value, "classification.domain_tags")) or [None]
    ]
    rows = []
    for key, group in group_by_key(
        memberships, lambda membership: membership[:2]
    ).items():
        resources = [entry.value["resource"] for *_, entry in group]
        n_datasets = sum(resource.get("type") == "dataset" for resource in resources)
        n_domains = len({entry.domain for *_, entry in group} - {None})
        views = sum(
            member(resource, "page_views.page_views_total") or 0
            for resource in resources
        )
        last_updated = max(
            filter(
                None,
                (
                    parse_utc_timestamp(resource.get("data_updated_at"))
                    for resource in resources
                ),
            ),
            default=None,
        )
        rows.append((*key, len(group), n_datasets, n_domains, views, last_updated))
    return rows


def dataset_refresh_plan(tables):
    snapshots = (stored(tables), first_entries(entries(get_latest_crawl_files(tables))))
    rows = []
    for d in datasets(tables):
        envelopes = (
            snapshot[d.id].value if d.id in snapshot else None for snapshot in snapshots
        )
        old_ts, new_ts = (
            parse_utc_timestamp(member(envelope, "resource.data_updated_at"))
            for envelope in envelopes
        )
        checks = {
            "unlisted": d.id not in snapshots[1],
            "broken": d.names[0] == "{",
            "unknown": None in (old_ts, new_ts),
        }
        status = next(filter(checks.get, checks), None) or (
            "stale" if new_ts > old_ts else "current"
        )
        url = None
        if status in ("broken", "stale"):
            host = (
                d.portal
                if snapshots[1][d.id].domain is None
                else snapshots[1][d.id].domain
            )
            url = f"https://{host}/api/views/{d.id}/rows.csv?accessType=DOWNLOAD&api_foundry=true"
        rows.append((d.path, d.id, old_ts, new_ts, status, url))
    return rows


def walk_json_values(value, path="$"):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    yield path, type_names.get(type(value), "number")
    for name, child in value.items() if isinstance(value, dict) else ():
        yield from walk_json_values(child, f"{path}.{name}")
    for child in value if isinstance(value, list) else ():
        yield from walk_json_values(child, f"{path}[]")


def catalog_json_paths(tables):
    n_values, n_entries = Counter(), Counter()
    for entry in entries(get_latest_crawl_files(tables)):
        typed_paths = [
            (entry.domain, *typed_path) for typed_path in walk_json_values(entry.value)
        ]
        n_values.update(typed_paths)
        n_entries.update(set(typed_paths))
    return [(*key, n, n_entries[key]) for key, n in n_values.items()]


def json_path_drift(tables):
    schemas = defaultdict(lambda: defaultdict(lambda: defaultdict(Counter)))
    rows = []
    for crawl_no, files in group_files_by_crawl(tables).items():
        for entry in entries(files):
            for path, json_type in walk_json_values(entry.value):
                schemas[entry.domain][crawl_no][path][json_type] += 1
    for domain, schema_by_crawl in schemas.items():
        for crawl_pair in pairwise(schema_by_crawl):
            for path in {
                *schema_by_crawl[crawl_pair[0]],
                *schema_by_crawl[crawl_pair[1]],
            }:
                old_counts, new_counts = (
                    schema_by_crawl[crawl_no][path] for crawl_no in crawl_pair
                )
                old_types = old_counts.keys() - {"null"}
                new_types = new_counts.keys() - {"null"}
                if old_counts.keys() != new_counts.keys():
                    change = (
                        "appeared"
                        if not old_counts
                        else "retyped" if new_counts else "vanished"
                    )
                    stats = (
                        sorted(old_counts),
                        sorted(new_counts),
                        old_counts.total(),
                        new_counts.total(),
                    )
                    rows.append(
                        (
                            domain,
                            path,
                            *crawl_pair,
                            change,
                            *stats,
                            bool(
                                old_types and (not new_types or new_types - old_types)
                            ),
                        )
                    )
    return rows
