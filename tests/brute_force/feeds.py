"""Reference implementations of the final tables produced by the streaming queries."""

import math
from collections import Counter
from datetime import UTC

from tests.brute_force.search import document, is_match
from tests.brute_force.terms import (
    cell_class,
    changes,
    columns,
    group_files_by_crawl,
    datasets,
    entries,
    get_final_resources,
    first_entries,
    group_by_key,
    parse_utc_timestamp,
    member,
    parse,
)


def stream_catalog_ingest(tables):
    rows, first_crawls = {}, {}
    for crawl_no, files in group_files_by_crawl(tables).items():
        for resource_id, entry in first_entries(entries(files)).items():
            latest = (
                entry.path,
                entry.domain,
                member(entry.value, "resource.name"),
                len(columns(entry.value)),
            )
            rows[resource_id] = (
                resource_id,
                *latest,
                first_crawls.setdefault(resource_id, crawl_no),
                crawl_no,
            )
    return list(rows.values())


def stream_catalog_changes(tables):
    return [
        (
            r.id,
            r.domain,
            member(r.value, "resource.name"),
            member(r.value, "resource.description"),
            len(columns(r.value)),
            r.change_id,
        )
        for r in get_final_resources(tables).values()
    ]


def stream_search_alerts(tables):
    alerts = {}
    for change in (
        change for change in changes(tables) if change["change_type"] != "delete"
    ):
        doc_tokens = document(parse(change["envelope"]))
        for request in (
            request
            for request in tables["search_requests"]
            if is_match(doc_tokens, request)
        ):
            alerts.setdefault(
                (request["request_id"], change["resource_id"]),
                (change["change_id"], change["changed_at"]),
            )
    return [(*key, *earliest) for key, earliest in alerts.items()]


def stream_change_counts(tables):
    def get_domain_and_day(change):
        return change["domain"], change["changed_at"].astimezone(UTC).replace(
            hour=0, minute=0, second=0, microsecond=0
        )

    return [
        (
            *key,
            len(group),
            *(
                sum(change["change_type"] == change_type for change in group)
                for change_type in ("insert", "update", "delete")
            ),
        )
        for key, group in group_by_key(changes(tables), get_domain_and_day).items()
    ]


def stream_type_profile(tables):
    class_counts = {
        (d.path, cid): Counter(cell_class(cells[cid]) for cells in d.cells.values())
        for d in datasets(tables)
        for cid in d.profiled
    }
    return [
        (*key, counts["null"], counts["integer"], counts["real"], counts["text"])
        for key, counts in class_counts.items()
    ]


def stream_crawl_lag(tables):
    entry_file_pairs = (
        (entry, file)
        for files in group_files_by_crawl(tables).values()
        for file in files
        for entry in entries([file])
    )
    pairs_by_id = group_by_key(entry_file_pairs, lambda pair: pair[0].id)
    rows = []
    for change in (
        change for change in changes(tables) if change["change_type"] != "delete"
    ):
        change_time = math.floor(change["changed_at"].replace(tzinfo=UTC).timestamp())
        version = parse_utc_timestamp(
            member(parse(change["envelope"]), "resource.updatedAt")
        )
        pairs_in_window = [
            pair
            for pair in pairs_by_id[change["resource_id"]]
            if 0 <= pair[1]["mtime"] - change_time <= 30 * 86400
        ]
        crawled_versions = (
            (parse_utc_timestamp(member(entry.value, "resource.updatedAt")), file)
            for entry, file in pairs_in_window
        )
        seen = [
            (f["mtime"] - change_time, f["crawl_no"], f["path"])
            for crawled_version, f in crawled_versions
            if crawled_version and version and crawled_version >= version
        ]
        status = "seen" if seen else "unconfirmed" if pairs_in_window else "uncrawled"
        rows.append(
            (
                change["change_id"],
                change["resource_id"],
                status,
                *min(seen, default=[None] * 3)[::-1],
            )
        )
    return rows
