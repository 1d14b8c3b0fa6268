"""Brute-force reference implementations of key, dependency and relationship discovery, comparing all pairs."""

import math
import re
from collections import Counter, defaultdict, namedtuple
from itertools import combinations, groupby, permutations

from tests.brute_force import shapes
from tests.brute_force.terms import (
    most_common_value,
    datasets,
    get_delimiter,
    group_by_key,
    is_numeric,
    split,
)

ValueSet = namedtuple("ValueSet", "path cid portal counts n_rows")


def _build_value_sets(all_datasets):
    return [
        ValueSet(d.path, cid, d.portal, Counter(d.filled(cid)), len(d.values))
        for d in all_datasets
        for cid in d.cids
    ]


def candidate_keys(tables):
    def is_key(d, cids):
        key_values = [
            tuple(values[cid] for cid in cids) for values in d.values.values()
        ]
        return len(set(key_values)) == len(key_values) >= 2 and all(
            None not in values for values in key_values
        )

    rows = []
    for d in datasets(tables):
        simple_keys = [(cid,) for cid in d.profiled if is_key(d, [cid])]
        composite_keys = [
            pair
            for pair in combinations(
                [c for c in d.profiled if (c,) not in simple_keys], 2
            )
            if is_key(d, pair)
        ]
        rows += [
            (d.path, ",".join(map(str, key)), len(d.values))
            for key in simple_keys + composite_keys
        ]
    return rows


def _find_dependencies(d):
    for lhs, rhs in permutations(d.cids[:10], 2):
        groups = group_by_key(
            zip(d.column(lhs), d.column(rhs)), lambda pair: pair[0]
        ).values()
        if 2 * len(groups) <= len(d.values) and len(set(d.column(rhs))) >= 2:
            yield lhs, rhs, len(d.values), len(groups), sum(
                len(group) - max(Counter(group).values()) for group in groups
            )


def functional_dependencies(tables):
    return [
        (d.path, *dependency)
        for d in datasets(tables)
        for dependency in _find_dependencies(d)
        if 100 * dependency[-1] <= len(d.values)
    ]


def _find_similar_pairs(value_sets):
    for a, b in combinations(value_sets, 2):
        n_shared = len(a.counts.keys() & b.counts.keys())
        n_union = len(a.counts) + len(b.counts) - n_shared
        if a.path != b.path and 2 * n_shared >= n_union:
            yield a.path, a.cid, b.path, b.cid, len(a.counts), len(
                b.counts
            ), n_shared, n_shared / n_union


def column_overlap(tables):
    large_sets = [s for s in _build_value_sets(datasets(tables)) if len(s.counts) >= 20]
    return [
        pair
        for value_sets in group_by_key(large_sets, lambda s: s.portal).values()
        for pair in _find_similar_pairs(value_sets)
    ]


def identifier_similarities(tables):
    value_sets = [
        s
        for s in _build_value_sets(datasets(tables))
        if len(s.counts) >= 50 and 10 * len(s.counts) >= 9 * s.n_rows
    ]
    return {
        (a.path, a.cid, b.path, b.cid): len(a.counts.keys() & b.counts.keys())
        / len(a.counts.keys() | b.counts.keys())
        for a, b in combinations(value_sets, 2)
        if a.path != b.path
    }


def inclusion_dependencies(tables):
    rows = []
    for value_sets in group_by_key(
        _build_value_sets(datasets(tables)), lambda s: s.portal
    ).values():
        for child, parent in permutations(value_sets, 2):
            if (
                child.path != parent.path
                and len(child.counts) >= 10
                and len(parent.counts) == parent.n_rows
            ):
                orphan_counts = [
                    n for value, n in child.counts.items() if value not in parent.counts
                ]
                if 10 * len(orphan_counts) <= len(child.counts):
                    rows.append(
                        (
                            *child[:2],
                            *parent[:2],
                            len(child.counts),
                            len(child.counts) - len(orphan_counts),
                            sum(orphan_counts),
                        )
                    )
    return rows


def _build_join_graph(tables):
    graph = defaultdict(set)
    for child, _, parent, *_ in inclusion_dependencies(tables):
        graph[child].add(parent)
        graph[parent].add(child)
    return graph


def _compute_hop_counts(graph, start):
    hops, queue = {start: 0}, [start]
    for path in queue:
        for neighbor in graph[path] - hops.keys():
            hops[neighbor] = hops[path] + 1
            queue.append(neighbor)
    return hops


def joinable_dataset_groups(tables):
    graph = _build_join_graph(tables)
    return [
        (d.path, min(component := _compute_hop_counts(graph, d.path)), len(component))
        for d in datasets(tables)
    ]


def join_paths(tables):
    graph, rows = _build_join_graph(tables), []
    for group in group_by_key(datasets(tables), lambda d: d.portal).values():
        start = min(group, key=lambda d: (-len(d.values), d.path)).path
        hops = _compute_hop_counts(graph, start)
        for path, n_hops in hops.items():
            rows.append(
                (
                    path,
                    start,
                    n_hops,
                    min(
                        (p for p in graph[path] if hops[p] == n_hops - 1), default=None
                    ),
                )
            )
    return rows


def duplicate_datasets(tables):
    candidates = [d for d in datasets(tables) if d.values and d.names[0] != "{"]
    groups = group_by_key(
        candidates,
        lambda d: (tuple(d.labels), frozenset(Counter(d.values.values()).items())),
    ).values()
    return [
        (d.path, group[0].path, len(group), len(d.values))
        for group in groups
        if len(group) > 1
        for d in group
    ]


def dataset_union(tables):
    rows = []
    for series in group_by_key(
        (d for d in datasets(tables) if d.names[0] != "{"),
        lambda d: (d.portal, *d.labels),
    ).values():
        occurrences = [
            (d.path, record_no, values)
            for d in series
            for record_no, values in d.values.items()
            if len(series) > 1
        ]
        for values, group in group_by_key(
            occurrences, lambda occurrence: occurrence[2]
        ).items():
            rows.append(
                (
                    *group[0][:2],
                    series[0].path,
                    values,
                    len({path for path, *_ in group}),
                    len(group),
                )
            )
    return rows


def _parcel_rows(tables):
    return [
        (d, record_no, values[d.labels.index("parcel id")])
        for d in datasets(tables)
        if "parcel id" in d.labels
        for record_no, values in d.values.items()
    ]


def dataset_intersection(tables):
    rows = []
    for (portal, parcel_id), group in group_by_key(
        _parcel_rows(tables), lambda row: (row[0].portal, row[2])
    ).items():
        paths = sorted({d.path for d, *_ in group})
        if parcel_id is not None and len(paths) >= 2:
            rows.append((portal, parcel_id, len(paths), len(group), paths))
    return rows


def dataset_enrich(tables):
    lookup, fact_rows = {}, []
    for rows in sorted(
        group_by_key(_parcel_rows(tables), lambda row: row[0].path).values(),
        key=lambda rows: -len(rows),
    ):
        if len({parcel_id for *_, parcel_id in rows} - {None}) == len(rows):
            for d, record_no, parcel_id in rows:
                lookup.setdefault(
                    (d.portal, parcel_id), (d.path, record_no, d.values[record_no])
                )
        else:
            fact_rows += rows
    return [
        (d.path, record_no, parcel_id, *lookup.get((d.portal, parcel_id), [None] * 3))
        for d, record_no, parcel_id in fact_rows
    ]


def normalized_fragments(tables):
    rows = []
    for d in datasets(tables):
        exact_dependencies = [
            (lhs, rhs)
            for lhs, rhs, *_, violations in _find_dependencies(d)
            if violations == 0
        ]
        if exact_dependencies:
            key_cid, _ = most_common_value(
                Counter(lhs for lhs, _ in exact_dependencies)
            )
            cids = [rhs for lhs, rhs in exact_dependencies if lhs == key_cid]
            for value, group in group_by_key(
                zip(d.column(key_cid), d.values), lambda pair: pair[0]
            ).items():
                first_record_no = group[0][1]
                rows.append(
                    (
                        d.path,
                        first_record_no,
                        key_cid,
                        value,
                        cids,
                        [d.values[first_record_no][cid] for cid in cids],
                        len(group),
                    )
                )
    return rows


def shared_fragments(tables):
    fragments = {
        "district": ("district code", "district name"),
        "class": ("class code", "class name"),
        "firm": ("licence no", "firm name"),
    }
    occurrences = [
        (d.portal, fragment, key, name, d.path)
        for d in datasets(tables)
        for fragment, labels in fragments.items()
        if set(labels) <= set(d.labels)
        for key, name in zip(*(d.column(d.labels.index(label)) for label in labels))
        if key and name
    ]
    rows = []
    for key, group in group_by_key(occurrences, lambda row: row[:3]).items():
        name_counts = Counter(row[3] for row in group)
        name, n_agreeing = most_common_value(name_counts)
        rows.append(
            (
                *key,
                name,
                len(group),
                n_agreeing,
                len(name_counts),
                len({row[4] for row in group}),
            )
        )
    return rows


def _bounded_edit_distance(source, target):
    """Return the Damerau-Levenshtein distance if it is 0 or 1, otherwise None."""
    if source == target:
        return 0
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(source, target)) if a != b),
        min(len(source), len(target)),
    )
    a, b = source[prefix_len:], target[prefix_len:]
    return (
        1
        if a[1:] == b or a == b[1:] or a[1:] == b[1:] or a[1::-1] + a[2:] == b
        else None
    )


def repaired_keys(tables):
    by_path = {d.path: d for d in datasets(tables)}
    rows = []

    def get_attributes(d, values):
        return {
            (label, values[d.labels.index(label)])
            for label in d.labels
            if values[d.labels.index(label)]
        }

    for child_path, child_cid, parent_path, parent_cid, *_ in inclusion_dependencies(
        tables
    ):
        child, parent = by_path[child_path], by_path[parent_path]
        parent_rows, key_counts = {
            values[parent_cid]: values for values in parent.values.values()
        }, Counter(child.column(child_cid))
        for record_no, values in child.values.items():
            if (
                child_key := values[child_cid]
            ) is not None and child_key not in parent_rows:
                candidates = [
                    (
                        n_edits,
                        -len(
                            get_attributes(child, values)
                            & get_attributes(parent, parent_rows[key])
                        ),
                        -key_counts[key],
                        key,
                    )
                    for key in parent_rows
                    if (
                        n_edits := _bounded_edit_distance(
                            child_key.lower(), key.lower()
                        )
                    )
                    is not None
                ]
                n_edits, neg_n_agreeing, _, key = min(candidates, default=[None] * 4)
                repair = (
                    key,
                    n_edits,
                    neg_n_agreeing and -neg_n_agreeing,
                    len(candidates),
                )
                rows.append(
                    (
                        child_path,
                        child_cid,
                        record_no,
                        parent_path,
                        parent_cid,
                        child_key,
                        *repair,
                    )
                )
    return rows


def _match_edition_rows(old, new):
    labels = [label for label in dict.fromkeys(new.labels) if label in old.labels]
    sides = [
        {
            tuple(row[d.labels.index(label)] for label in labels): record_no
            for record_no, row in reversed(d.values.items())
        }
        for d in (old, new)
    ]

    def index_by_key(side, join_key):
        return {
            tuple(row[i] for i in join_key): (record_no, row)
            for row, record_no in side.items()
        }

    join_key = range(len(labels))
    for dropped in reversed(join_key):
        reduced_key = [i for i in join_key if i != dropped]
        if reduced_key and all(
            len(index_by_key(side, reduced_key)) == len(side) for side in sides
        ):
            join_key = reduced_key
    before, after = (index_by_key(side, join_key) for side in sides)
    for key_values in before.keys() | after.keys() if labels else ():
        yield labels, join_key, *(
            side.get(key_values, (None, None)) for side in (before, after)
        )


def _diff_editions(old, new):
    for (
        labels,
        join_key,
        (old_record_no, old_row),
        (new_record_no, new_row),
    ) in _match_edition_rows(old, new):
        if old_row != new_row:
            change = (
                "added"
                if old_row is None
                else "removed" if new_row is None else "changed"
            )
            changed_labels = (
                old_row
                and new_row
                and [label for label, a, b in zip(labels, old_row, new_row) if a != b]
            )
            yield old_record_no, new_record_no, change, labels, [
                labels[i] for i in join_key
            ], changed_labels, old_row, new_row


def edition_changes(tables):
    latest, rows = {}, []
    for edition_no, records in sorted(
        group_by_key(tables["dataset_editions"], lambda row: row["edition_no"]).items()
    ):
        for d in (
            d for d in datasets({"dataset_records": records}) if d.names[0] != "{"
        ):
            if d.path in latest:
                rows += [
                    (d.path, edition_no, *change)
                    for change in _diff_editions(latest[d.path], d)
                ]
            latest[d.path] = d
    return rows


def edition_row_history(tables):
    latest, histories, rows = {}, [], []
    for edition_no, records in sorted(
        group_by_key(tables["dataset_editions"], lambda row: row["edition_no"]).items()
    ):
        for d in (
            d for d in datasets({"dataset_records": records}) if d.names[0] != "{"
        ):
            _, prev_dataset, prev_histories = latest.get(d.path, (None, None, {}))
            prev_record_nos = (
                {
                    new[0]: old[0]
                    for _, _, old, new in _match_edition_rows(prev_dataset, d)
                }
                if prev_dataset
                else {}
            )
            labels, current_histories = list(dict.fromkeys(d.labels)), {}
            distinct_rows = {
                tuple(row[d.labels.index(label)] for label in labels): record_no
                for record_no, row in reversed(d.values.items())
            }
            for values, record_no in distinct_rows.items():
                if prev_record_nos.get(record_no) is None:
                    histories.append((d.path, []))
                current_histories[record_no] = prev_histories.get(
                    prev_record_nos.get(record_no), histories[-1][1]
                )
                current_histories[record_no].append(
                    (edition_no, record_no, labels, values)
                )
            latest[d.path] = edition_no, d, current_histories
    for path, history in histories:
        versions = [
            list(run)
            for _, run in groupby(
                history, lambda row: {cell for cell in zip(*row[2:]) if cell[1]}
            )
        ]
        for version_no, version in enumerate(versions, 1):
            end_reason = (
                "changed"
                if version_no < len(versions)
                else "removed" if version[-1][0] != latest[path][0] else None
            )
            rows.append(
                (
                    path,
                    *history[0][:2],
                    version_no,
                    version[0][0],
                    version[-1][0],
                    len(version),
                    *version[0][1:],
                    end_reason,
                )
            )
    return rows


def _is_typo(old, new):
    shorter, longer = sorted([old.lower(), new.lower()], key=len)
    return shorter == longer or any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def repaired_cells(tables):
    rows = []
    for d in datasets(tables):
        proposals = defaultdict(list)
        for determinant in d.cids:
            non_null_rows = [
                (record_no, row)
                for record_no, row in d.values.items()
                if row[determinant] is not None
            ]
            groups = group_by_key(
                non_null_rows, lambda item: item[1][determinant]
            ).values()
            for cid in (
                cid
                for cid in d.cids
                if cid != determinant and len(non_null_rows) >= 5 * len(groups) > 0
            ):
                modes = [
                    (group, *Counter(row[cid] for _, row in group).most_common(1)[0])
                    for group in groups
                ]
                majorities = [mode for mode in modes if 2 * mode[2] > len(mode[0])]
                has_no_dominant_value = 2 * max(
                    Counter(row[cid] for _, row in non_null_rows).values()
                ) <= len(non_null_rows)
                if has_no_dominant_value and 100 * sum(
                    support for *_, support in majorities
                ) >= 95 * len(non_null_rows):
                    cells = (
                        (record_no, row[cid], new, support)
                        for group, new, support in majorities
                        for record_no, row in group
                        if new
                    )
                    for record_no, old, new, support in cells:
                        if old != new and (old is None or _is_typo(old, new)):
                            proposals[record_no, cid].append(
                                (old, new, determinant, support)
                            )
        rows += [
            (d.path, *cell, *max(repairs, key=lambda repair: repair[-1]))
            for cell, repairs in proposals.items()
        ]
    return rows


def cleaned_datasets(tables):
    accepted_repairs = defaultdict(lambda: defaultdict(set))
    rows = []
    for path, record_no, cid, _, new, *_ in repaired_cells(tables):
        accepted_repairs[path, record_no][cid].add(new)
    by_path = {d.path: d for d in datasets(tables)}
    for (
        path,
        cid,
        record_no,
        *_,
        old,
        new,
        n_edits,
        n_agreeing,
        n_candidates,
    ) in repaired_keys(tables):
        column = by_path[path].column(cid)
        if (n_edits == 0 or n_candidates == 1 and n_agreeing) and column.count(
            new
        ) > column.count(old):
            accepted_repairs[path, record_no][cid].add(new)

    def format_csv_field(cell, delimiter):
        needs_quotes = cell is not None and (
            cell == "" or set(cell) & {delimiter, '"', "\r", "\n"}
        )
        return '"' + cell.replace('"', '""') + '"' if needs_quotes else cell or ""

    for record in tables["dataset_records"]:
        path, record_no, text = (
            record["path"],
            record["record_no"],
            record["record_text"],
        )
        if patch := {
            cid: min(values)
            for cid, values in accepted_repairs[path, record_no].items()
            if len(values) == 1
        }:
            delimiter = get_delimiter(path)
            fields = dict(enumerate(split(text, delimiter))) | patch
            text = delimiter.join(
                format_csv_field(fields.get(cid), delimiter)
                for cid in range(max(fields) + 1)
            )
        rows.append((path, record_no, text, sorted(patch)))
    return rows


def _parse_coordinates(d, row):
    wkt_matches = (re.fullmatch(r"POINT \((\S+) (\S+)\)", value or "") for value in row)
    axis_aliases = ("lon", "longitude", "easting"), ("lat", "latitude", "northing")
    axis_values = [
        next((value for label, value in zip(d.labels, row) if label in aliases), None)
        for aliases in axis_aliases
    ]
    pairs = [*(match.groups() for match in wkt_matches if match), axis_values]
    return next(
        (tuple(map(float, pair)) for pair in pairs if all(map(is_numeric, pair))),
        (math.inf, math.inf),
    )


def _haversine_metres(point, other_point):
    lon, lat, other_lon, other_lat = map(math.radians, (*point, *other_point))
    lon_term = (
        math.cos(lat) * math.cos(other_lat) * math.sin((lon - other_lon) / 2) ** 2
    )
    return round(
        2
        * 6_371_000
        * math.asin(min(1, math.sqrt(math.sin((lat - other_lat) / 2) ** 2 + lon_term)))
    )


def nearby_rows(tables):
    points = (
        (d.path, record_no, *_parse_coordinates(d, row))
        for d in datasets(tables)
        for record_no, row in d.values.items()
    )
    valid_points = [row for row in points if abs(row[2]) <= 180 and abs(row[3]) <= 90]
    rows = []
    for row in valid_points:
        candidates = (
            other
            for other in valid_points
            if abs(other[3] - row[3]) < 0.01 and other[0] != row[0]
        )
        neighbors = [
            (metres, *other[:2])
            for other in candidates
            if (metres := _haversine_metres(row[2:], other[2:])) <= 1000
        ]
        metres, *nearest = min(neighbors, default=[None] * 3)
        rows.append((*row, len(neighbors), *nearest, metres))
    return rows


def dataset_footprints(tables):
    points = (
        (d.path, _parse_coordinates(d, row))
        for d in datasets(tables)
        for row in d.values.values()
    )
    valid_points = [
        (path, shapes.to_fixed_point(point))
        for path, point in points
        if abs(point[0]) <= 180 and abs(point[1]) <= 90
    ]
    rows = []
    for path, group in group_by_key(valid_points, lambda row: row[0]).items():
        hull = shapes.convex_hull([point for _, point in group])
        covered_paths = [
            other
            for other, point in valid_points
            if other != path and shapes.polygon_covers([hull + hull[:1]], point)
        ]
        rows.append(
            (
                path,
                len(group),
                len(hull),
                shapes.outline(hull),
                len(covered_paths),
                len(set(covered_paths)),
            )
        )
    return rows


def find_minimal_determinants(rows, max_columns):
    """Return one table's minimal ``(determinant, cid)`` dependencies by exhaustive search over column sets."""
    rows, dependencies = set(map(tuple, rows)), []
    baseline_error_rates = [
        1 - max(Counter(column).values()) / len(rows) for column in zip(*rows)
    ]
    for size in range(1, max_columns + 1):
        smaller_dependencies, non_constant_cids = list(dependencies), [
            cid for cid, rate in enumerate(baseline_error_rates) if rate
        ]
        for determinant in combinations(non_constant_cids, size):
            if any(
                {*lhs, cid} <= set(determinant) for lhs, cid in smaller_dependencies
            ):
                continue
            groups = [
                group
                for group in group_by_key(
                    rows, lambda row: tuple(row[i] for i in determinant)
                ).values()
                if group[1:]
            ]
            n_repeats = sum(len(group) - 1 for group in groups)
            for cid in (
                set(non_constant_cids)
                - set(determinant)
                - {cid for _, cid in smaller_dependencies}
            ):
                n_errors = sum(
                    len(group) - max(Counter(row[cid] for row in group).values())
                    for group in groups
                )
                expected_errors = n_repeats * baseline_error_rates[cid]
                if (
                    n_repeats >= 8
                    and min(size, 2) * n_errors <= 0.1 * expected_errors
                    and (size == 1 or expected_errors >= 16)
                ):
                    dependencies.append((determinant, cid))
    return dependencies
