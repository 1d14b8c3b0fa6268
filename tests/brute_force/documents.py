"""Reference implementations of the notebook link and PDF layout queries."""

import re
from collections import Counter, namedtuple
from itertools import groupby
from urllib.parse import urlsplit
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.brute_force.datasets import count_type_signatures
from tests.brute_force.search import find_phrase_starts
from tests.brute_force.terms import (
    array,
    at,
    columns,
    most_common_value,
    datasets,
    get_final_resources,
    group_by_key,
    is_numeric,
    member,
    parse,
    stored,
    tokens,
    value_of,
)

HOME_PORTAL = "data.velmarrow.example"

Link = namedtuple("Link", "notebook_id pos label url id host")


def _extract_first_cells(tables):
    for row in sorted(tables["notebooks"], key=lambda row: row["notebook_id"]):
        source = member(at(array(parse(row["body"]), "cells"), 0), "source")
        if source is not None:
            yield row["notebook_id"], "".join(source)


def _extract_links(tables):
    links = []
    for notebook_id, source in _extract_first_cells(tables):
        for pos, (label, url) in enumerate(
            re.findall(r'(?<!!)\[([^][]*)\]\(([^\s()]+)(?: "[^"]*")?\)', source)
        ):
            last_segment = urlsplit(url).path.rstrip("/").rsplit("/", 1)[-1]
            linked_id = (
                last_segment
                if len(last_segment) == 9 and last_segment[4] == "-"
                else None
            )
            links.append(
                Link(notebook_id, pos, label, url, linked_id, urlsplit(url).hostname)
            )
    return links


def _group_links_by_id(tables):
    return group_by_key(
        (link for link in _extract_links(tables) if link.id), lambda link: link.id
    )


def notebook_cells(tables):
    return list(_extract_first_cells(tables))


def markdown_links(tables):
    return [link[:5] for link in _extract_links(tables)]


def notebook_download_manifest(tables):
    rows = []
    for resource_id, links in _group_links_by_id(tables).items():
        host = links[0].host or HOME_PORTAL
        url = f"https://{host}/api/views/{resource_id}/rows.csv?accessType=DOWNLOAD&api_foundry=true"
        rows.append(
            (
                resource_id,
                host,
                url,
                f"{resource_id}.csv",
                len(links),
                len({link.notebook_id for link in links}),
            )
        )
    return rows


def notebook_resource_lookup(tables):
    home_resources = {
        resource_id: resource.value
        for resource_id, resource in stored(tables).items()
        if resource.domain == HOME_PORTAL
    }
    return [
        (
            notebook_id,
            resource_id,
            member(home_resources[resource_id], "resource.name"),
            field_names := array(
                home_resources[resource_id], "resource.columns_field_name"
            ),
            len(field_names),
        )
        for notebook_id, resource_id in {
            (link.notebook_id, link.id)
            for link in _extract_links(tables)
            if link.id in home_resources
        }
    ]


def notebook_link_audit(tables):
    final_resources = get_final_resources(tables)
    changed_ids = {row["resource_id"] for row in tables["resource_changes"]}
    rows = []
    for link in (link for link in _extract_links(tables) if link.id):
        domain = final_resources[link.id].domain if link.id in final_resources else None
        if link.id not in final_resources:
            status = "deleted" if link.id in changed_ids else "unknown"
        else:
            status = (
                "ok"
                if None in (link.host, domain) or link.host == domain.lower()
                else "other_host"
            )
        rows.append((link.notebook_id, link.pos, link.id, link.host, domain, status))
    return rows


def notebook_dataset_profile(tables):
    datasets_by_id = group_by_key(datasets(tables), lambda d: d.id)
    rows = []
    for resource_id, links in _group_links_by_id(tables).items():
        n_notebooks = len({link.notebook_id for link in links})
        profiles = [
            (
                resource_id,
                d.path,
                n_notebooks,
                len(d.cells),
                len(count_type_signatures(d)),
                *most_common_value(count_type_signatures(d)),
            )
            for d in datasets_by_id[resource_id]
        ]
        rows += profiles or [(resource_id, None, n_notebooks, None, None, None, None)]
    return rows


def _parse_layout_documents(tables):
    for row in tables["layout_docs"]:
        try:
            yield row, minidom.parseString(
                row["layout_xml"] or ""
            ).getElementsByTagName("page")
        except ExpatError:
            continue


def _children(pages, tag):
    return [
        child for page in pages for child in page.childNodes if child.nodeName == tag
    ]


def _get_text_attribute(element, name):
    return element.getAttribute(name) if element.hasAttribute(name) else None


def _get_numeric_attribute(element, name):
    return (
        float(_get_text_attribute(element, name))
        if is_numeric(_get_text_attribute(element, name))
        else None
    )


def _page_number(page):
    return (
        int(page.getAttribute("number"))
        if re.fullmatch("[+-]?[0-9]+", page.getAttribute("number"))
        else None
    )


def _get_text_content(node):
    return (
        node.data
        if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE)
        else "".join(map(_get_text_content, node.childNodes))
    )


def pdf_pages(tables):
    return [
        (
            row["doc_id"],
            pos,
            _page_number(p),
            *(_get_numeric_attribute(p, n) for n in ("height", "width", "top", "left")),
            _get_text_attribute(p, "position"),
        )
        for row, pages in _parse_layout_documents(tables)
        for pos, p in enumerate(pages)
    ]


def pdf_fonts(tables):
    return [
        (
            row["doc_id"],
            pos,
            _page_number(f.parentNode),
            _get_text_attribute(f, "id"),
            _get_numeric_attribute(f, "size"),
            _get_text_attribute(f, "family"),
            _get_text_attribute(f, "color"),
        )
        for row, pages in _parse_layout_documents(tables)
        for pos, f in enumerate(_children(pages, "fontspec"))
    ]


def pdf_text_boxes(tables):
    bbox_attributes = ("top", "left", "width", "height")
    return [
        (
            row["doc_id"],
            pos,
            _page_number(b.parentNode),
            *(_get_numeric_attribute(b, n) for n in bbox_attributes),
            _get_text_attribute(b, "font"),
            _get_text_content(b),
        )
        for row, pages in _parse_layout_documents(tables)
        for pos, b in enumerate(_children(pages, "text"))
    ]


def _extract_lines(page):
    """Return the page's lines, each a list of ``(top, left, order, text, font)`` boxes sorted left to right."""
    boxes = [
        (
            _get_numeric_attribute(b, "top"),
            _get_numeric_attribute(b, "left"),
            order,
            value_of(_get_text_content(b)),
            _get_text_attribute(b, "font"),
        )
        for order, b in enumerate(_children([page], "text"))
    ]
    return _group_into_lines(boxes)


def _group_into_lines(boxes):
    lines = []
    for box in sorted(box for box in boxes if None not in box[:4]):
        if not lines or box[0] - lines[-1][-1][0] > 3:
            lines.append([])
        lines[-1].append(box)
    return [sorted(line, key=lambda box: box[1:3]) for line in lines]


def pdf_lines(tables):
    rows = []
    for row, pages in _parse_layout_documents(tables):
        fonts = [
            font for font in _children(pages, "fontspec") if font.hasAttribute("id")
        ]
        font_sizes = {
            _get_text_attribute(font, "id"): _get_numeric_attribute(font, "size")
            for font in reversed(fonts)
        }
        for page_pos, page in enumerate(pages):
            for line_no, line in enumerate(_extract_lines(page)):
                max_font_size = max(
                    (
                        font_sizes[box[4]]
                        for box in line
                        if font_sizes.get(box[4]) is not None
                    ),
                    default=None,
                )
                text = " ".join(box[3] for box in line)
                rows.append(
                    (
                        row["doc_id"],
                        page_pos,
                        line_no,
                        min(line)[0],
                        len(line),
                        text,
                        max_font_size,
                    )
                )
    return rows


def _extract_code_lists(pages):
    lines = [
        [box[3] for box in line] for page in pages for line in _extract_lines(page)
    ]
    body_lines = (
        texts
        for texts in lines
        if len(texts) > 1 or not re.fullmatch("Page [0-9]+", texts[0])
    )
    runs = (list(run) for n_texts, run in groupby(body_lines, len) if n_texts == 2)
    return [dict(reversed(run)) for run in runs if len(run) >= 2]


def pdf_code_lists(tables):
    datasets_by_id = group_by_key(datasets(tables), lambda d: d.id)
    rows = []
    for source in ("layout_docs", "codebook_docs"):
        for row, pages in _parse_layout_documents({"layout_docs": tables[source]}):
            column_counts = [
                (d.path, cid, Counter(d.filled(cid)))
                for d in datasets_by_id[row["resource_id"]]
                for cid in d.cids
            ]
            for list_no, code_list in enumerate(_extract_code_lists(pages)):
                candidates = [
                    column
                    for column in column_counts
                    if 2 * len(column[2].keys() & code_list) >= len(code_list)
                ]
                path, cid, counts = max(
                    candidates,
                    key=lambda c: len(c[2].keys() & code_list),
                    default=(None, None, {}),
                )
                for code in code_list.keys() | counts.keys():
                    status = (
                        "unchecked"
                        if path is None
                        else "used" if counts[code] else "unused"
                    )
                    usage = (
                        path,
                        cid,
                        path and counts[code],
                        status if code in code_list else "undocumented",
                    )
                    rows.append(
                        (
                            source,
                            row["doc_id"],
                            list_no,
                            code,
                            code_list.get(code),
                            *usage,
                        )
                    )
    return rows


def pdf_field_mentions(tables):
    resources, rows = stored(tables), []
    for row, pages in _parse_layout_documents(tables):
        if row["resource_id"] in resources:
            boxes = [
                (pos, tokens(_get_text_content(box)))
                for pos, page in enumerate(pages)
                for box in _children([page], "text")
            ]
            for column in columns(resources[row["resource_id"]].value):
                phrase = tokens(column.name)
                mention_pages = [
                    pos
                    for pos, box_tokens in boxes
                    if find_phrase_starts(box_tokens, phrase)
                ]
                rows.append(
                    (
                        row["doc_id"],
                        column.number,
                        row["resource_id"],
                        column.name,
                        len(mention_pages),
                        at(mention_pages, 0),
                    )
                )
    return rows


def _split_into_blocks(boxes):
    """Split ``(top, left, order, text, height, width)`` boxes into blocks by recursive XY-cut at the widest gap."""
    candidate_cuts = []
    for axis in (0, 1):
        for edge in {box[axis] for box in boxes} - {min(box[axis] for box in boxes)}:
            candidate_cuts.append(
                (
                    max(box[axis] + box[4 + axis] for box in boxes if box[axis] < edge)
                    - edge,
                    axis,
                    edge,
                )
            )
    negated_gap, axis, edge = min(candidate_cuts, default=(0, 0, 0))
    if -negated_gap < 20:
        return [boxes]
    return _split_into_blocks(
        [box for box in boxes if box[axis] < edge]
    ) + _split_into_blocks([box for box in boxes if box[axis] >= edge])


def pdf_blocks(tables):
    rows = []
    for row, pages in _parse_layout_documents(tables):
        elements_by_page = group_by_key(
            enumerate(_children(pages, "text")), lambda item: item[1].parentNode
        )
        for page_pos, page in enumerate(pages):
            boxes = [
                (
                    _get_numeric_attribute(b, "top"),
                    _get_numeric_attribute(b, "left"),
                    order,
                    value_of(_get_text_content(b)),
                )
                + tuple(
                    max(0, _get_numeric_attribute(b, name) or 0)
                    for name in ("height", "width")
                )
                for order, b in elements_by_page[page]
            ]
            valid_boxes = [box for box in boxes if None not in box]
            for block_no, lines in enumerate(
                map(
                    _group_into_lines,
                    _split_into_blocks(valid_boxes) if valid_boxes else [],
                )
            ):
                text = "\n".join(" ".join(box[3] for box in line) for line in lines)
                rows.append(
                    (
                        row["doc_id"],
                        page_pos,
                        block_no,
                        [box[2] for line in lines for box in line],
                        text,
                    )
                )
    return rows


def decoded_datasets(tables):
    lookups_by_column, rows = {}, []
    for *_, code, meaning, path, cid, _, _ in sorted(
        pdf_code_lists(tables), key=lambda row: row[:3]
    ):
        if meaning:
            lookups_by_column.setdefault((path, cid), {}).setdefault(code, meaning)
    for d in datasets(tables):
        lookups = [lookups_by_column.get((d.path, cid), {}) for cid in d.cids]
        for record_no, row in d.values.items():
            decoded = [cid for cid in d.cids if row[cid] in lookups[cid]]
            undocumented = [
                cid
                for cid in d.cids
                if lookups[cid] and row[cid] and cid not in decoded
            ]
            rows.append(
                (
                    d.path,
                    record_no,
                    [lookup.get(value, value) for lookup, value in zip(lookups, row)],
                    decoded,
                    undocumented,
                )
            )
    return rows
