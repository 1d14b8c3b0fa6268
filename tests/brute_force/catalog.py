"""Views of the stored catalog and reports on it."""

from collections import Counter

from tests.brute_force.loading import TIMES
from tests.brute_force.terms import (
    ARRAYS,
    array,
    changes,
    columns,
    commonest,
    grouped,
    instant,
    listings,
    member,
    parse,
    stored,
    value_of,
)

_TYPES = {"Number": "bigint", "Date": "timestamp_ntz", "Calendar date": "date"}
_DETAILS = "name id description attribution attribution_link type lens_view_type lens_display_type blob_mime_type"


def _resources(tables):
    return [resource for _, resource in sorted(stored(tables).items())]


def _get(resource, path):
    return member(resource.value, f"resource.{path}")


def resource_details(tables):
    return [
        (
            r.domain,
            r.id,
            member(r.value, "permalink"),
            *(_get(r, name) for name in _DETAILS.split()),
            *(instant(_get(r, name)) for name in TIMES),
        )
        for r in _resources(tables)
        if isinstance(member(r.value, "resource"), dict)
    ]


def resource_page_views(tables):
    counters = ("last_week", "last_month", "total")
    return [
        (
            r.domain,
            r.id,
            instant(_get(r, "updatedAt")),
            *(_get(r, f"page_views.page_views_{name}") for name in counters),
        )
        for r in _resources(tables)
        if isinstance(_get(r, "page_views"), dict)
    ]


def resource_categories(tables):
    return [
        (r.id, *item)
        for r in _resources(tables)
        for item in enumerate(array(r.value, "classification.categories"))
    ]


def resource_tags(tables):
    return [
        (r.id, *item)
        for r in _resources(tables)
        for item in enumerate(array(r.value, "classification.domain_tags"))
    ]


def portal_overview(tables):
    return [
        (
            domain,
            len(group),
            sum(bool(columns(r.value)) for r in group),
            sum(len(columns(r.value)) for r in group),
            sum(
                bool(value_of(column.description))
                for r in group
                for column in columns(r.value)
            ),
            sum(_get(r, "page_views.page_views_total") or 0 for r in group),
            max(
                filter(None, (instant(_get(r, "updatedAt")) for r in group)),
                default=None,
            ),
        )
        for domain, group in grouped(_resources(tables), lambda r: r.domain).items()
    ]


def top_resources(tables):
    def views(resource):
        return _get(resource, "page_views.page_views_last_month")

    viewed = [r for r in _resources(tables) if views(r) is not None]
    rows = []
    for category in {
        category
        for r in viewed
        for category in array(r.value, "classification.categories")
    } - {None}:
        group = sorted(
            (
                r
                for r in viewed
                if category in array(r.value, "classification.categories")
            ),
            key=lambda r: -views(r),
        )
        total = sum(map(views, group))
        for rank, r in enumerate(group[:10], 1):
            rows.append(
                (
                    category,
                    rank,
                    r.id,
                    r.domain,
                    _get(r, "name"),
                    views(r),
                    views(r) / total if total else None,
                )
            )
    return rows


def resource_history(tables):
    feed = grouped(changes(tables), lambda change: change["resource_id"])
    rows = [
        (
            r.id,
            0,
            None,
            feed[r.id][0]["changed_at"] if feed[r.id] else None,
            r.domain,
            _get(r, "name"),
        )
        for r in _resources(tables)
    ]
    for key, own in feed.items():
        ends = [change["changed_at"] for change in own[1:]] + [None]
        versions = [
            (change, end)
            for change, end in zip(own, ends)
            if change["change_type"] != "delete"
        ]
        for number, (change, end) in enumerate(versions, 1):
            name = member(parse(change["envelope"]), "resource.name")
            rows.append(
                (key, number, change["changed_at"], end, change["domain"], name)
            )
    return rows


def catalog_columns(tables):
    return [(r.id, *column) for r in _resources(tables) for column in columns(r.value)]


def shred_columns_zip(tables):
    return [
        (r.id, number, field_name, data_type, name, description)
        for r in _resources(tables)
        for number, (name, field_name, data_type, description) in enumerate(
            zip(*(_get(r, a) or [] for a in ARRAYS)), 1
        )
    ]


def tabular_resources(tables):
    return [(r.id, r.domain) for r in _resources(tables) if columns(r.value)]


def column_array_audit(tables):
    lengths = {
        r.id: [len(array(r.value, f"resource.{name}")) for name in ARRAYS]
        for r in _resources(tables)
    }
    return [
        (key, *sizes, min(sizes), len(set(sizes)) > 1)
        for key, sizes in lengths.items()
        if any(sizes[:2])
    ]


def column_position_usage(tables):
    widths = Counter(len(columns(r.value)) for r in _resources(tables))
    return [
        (i, widths[i], sum(n for width, n in widths.items() if width > i))
        for i in range(10_000)
    ]


def field_name_usage(tables):
    uses = [
        (r, column)
        for r in _resources(tables)
        for column in columns(r.value)
        if value_of(column.field_name)
    ]
    rows = []
    for name, group in grouped(
        uses, lambda use: value_of(use[1].field_name).lower()
    ).items():
        ids = {r.id for r, _ in group}
        domains = {r.domain for r, _ in group} - {None}
        types = Counter(
            column.data_type for _, column in group if column.data_type is not None
        )
        if len(ids) >= 2:
            rows.append(
                (
                    name,
                    len(group),
                    len(ids),
                    len(domains),
                    len(types),
                    commonest(types)[0],
                )
            )
    return rows


def nest_catalog(tables):
    by_domain = grouped(_resources(tables), lambda r: r.domain)
    rows = []
    for domain in {*by_domain, *dict(listings(tables))} - {None}:
        documents = [
            (r.id, _get(r, "name"), columns(r.value)) for r in by_domain[domain]
        ]
        rows += [
            (domain, start // 1000, documents[start : start + 1000])
            for start in range(0, len(documents) or 1, 1000)
        ]
    return rows


def _schemas(tables, field):
    return [
        (r.id, list(map(field, columns(r.value))))
        for r in _resources(tables)
        if columns(r.value)
    ]


def typed_schemas(tables):
    return _schemas(
        tables,
        lambda c: (c.field_name, _TYPES.get(c.data_type, "string"), c.description),
    )


def positional_schemas(tables):
    return _schemas(
        tables,
        lambda c: (f"f_{c.number}_{c.field_name or ''}", "string", c.description),
    )


def typed_tables_create(tables):
    routes = {row["domain"]: row["schema_name"] for row in tables["schema_routes"]}
    rows = []
    for r in _resources(tables):
        own = columns(r.value)
        too_long = any(len(column.field_name or "") >= 100 for column in own)
        status = "long_field_name" if too_long else "eligible" if own else "no_columns"
        types = (
            [_TYPES.get(column.data_type, "string") for column in own]
            if status == "eligible"
            else None
        )
        rows.append(
            (
                r.id,
                routes.get(r.domain, "default"),
                "r_" + r.id.replace("-", "_"),
                len(own),
                status,
                types,
            )
        )
    return rows
