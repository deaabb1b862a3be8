"""Plain-Python versions of a few jobs, for brute-force comparison on
small tables."""

from __future__ import annotations

import re
import unicodedata


def union_find_components(vertices, edges):
    """{vertex: (smallest vertex of its component, component size)}."""
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in parent:
        groups.setdefault(find(v), []).append(v)
    out = {}
    for members in groups.values():
        smallest = min(members)
        for m in members:
            out[m] = (smallest, len(members))
    return out


def parse_csv_file(lines):
    """Records of one export file given its (line_no, text) pairs, by a
    character-by-character reading of the rules.

    Returns [(first line_no, cells, malformed)] including the header and
    without records that are one empty line."""
    lines = sorted(lines)
    texts = []
    for no, t in lines:
        if t.endswith("\r"):
            t = t[:-1]
        if no == 1 and t.startswith("﻿"):
            t = t[1:]
        texts.append((no, t))
    records = []
    i = 0
    while i < len(texts):
        first = texts[i][0]
        cells, cell, bad = [], "", False
        state = "start"
        n_lines = 0
        done = False
        while not done:
            no, t = texts[i]
            n_lines += 1
            j = 0
            while j < len(t):
                ch = t[j]
                if state == "start":
                    if ch == '"':
                        state = "quoted"
                    elif ch == ",":
                        cells.append(cell)
                        cell = ""
                    else:
                        cell += ch
                        state = "plain"
                elif state == "plain":
                    if ch == ",":
                        cells.append(cell)
                        cell = ""
                        state = "start"
                    else:
                        cell += ch
                elif state == "quoted":
                    if ch == '"':
                        if j + 1 < len(t) and t[j + 1] == '"':
                            cell += '"'
                            j += 1
                        else:
                            state = "closed"
                    else:
                        cell += ch
                elif state == "closed":
                    if ch == ",":
                        cells.append(cell)
                        cell = ""
                        state = "start"
                    else:
                        bad = True
                        cell += ch
                        state = "plain"
                j += 1
            i += 1
            if state == "quoted" and i < len(texts):
                cell += "\n"
                continue
            if state == "quoted":
                bad = True
            cells.append(cell)
            done = True
        if n_lines == 1 and cells == [""]:
            continue
        records.append((first, cells, bad))
    return records


WHITE_SPACE = re.compile("[\t\n\x0b\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def normalized_words(text):
    if text is None:
        return []
    out = []
    for piece in WHITE_SPACE.split(text.lower()):
        chars = list(piece)
        keep = [unicodedata.category(c)[0] in "LN" for c in chars]
        if True in keep:
            a = keep.index(True)
            b = len(keep) - keep[::-1].index(True)
            out.append(piece[a:b])
    return out


def scan_cells(text: str, in_quotes: bool = False) -> tuple[list[str], bool, str | None]:
    """Split ``text`` into cells.

    ``in_quotes`` says the text starts inside a quoted cell (the line before
    ended inside one).  Returns the cells, whether the text ends inside a
    quoted cell, and the first malformation found (or None).
    """
    cells: list[str] = []
    buf: list[str] = []
    error: str | None = None
    pos, n = 0, len(text)
    quoted = in_quotes
    while True:
        if not quoted:
            if pos < n and text[pos] == '"':
                quoted = True
                pos += 1
                continue
            j = text.find(",", pos)
            if j < 0:
                cells.append("".join(buf) + text[pos:])
                return cells, False, error
            cells.append("".join(buf) + text[pos:j])
            buf = []
            pos = j + 1
            continue
        j = text.find('"', pos)
        if j < 0:
            buf.append(text[pos:])
            cells.append("".join(buf))
            return cells, True, error or "unclosed quote"
        buf.append(text[pos:j])
        if j + 1 < n and text[j + 1] == '"':
            buf.append('"')
            pos = j + 2
            continue
        quoted = False
        pos = j + 1
        k = text.find(",", pos)
        tail = text[pos:] if k < 0 else text[pos:k]
        if tail:
            error = error or "text after closing quote"
            buf.append(tail)
        cells.append("".join(buf))
        buf = []
        if k < 0:
            return cells, False, error
        pos = k + 1
