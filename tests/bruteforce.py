"""Plain-Python statements of job semantics, used to check the Spark jobs row by row."""

from __future__ import annotations

import hashlib
import json
import math
import re
import statistics


def fold_of(key, k=5, seed=2018) -> int:
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) % k


def norm_prefix(p: str) -> str:
    return re.sub(r"^\s+|\s+$", "", p.lower())


def parse_suggestions(q):
    """Ordered (text, prob) pairs; a repeated text keeps its first position and last value."""
    if q is None:
        return []
    try:
        obj = json.loads(q, object_pairs_hook=list)
    except ValueError:
        return []
    if not isinstance(obj, list):
        return []
    out: dict[str, float | None] = {}
    for key, value in obj:
        try:
            out[key] = float(value)
        except (TypeError, ValueError):
            out[key] = None
    return list(out.items())


def ranked(entries):
    idx = list(enumerate(entries))
    idx.sort(key=lambda e: (e[1][1] is None, -(e[1][1] or 0.0), e[0]))
    return [e for _, e in idx]


def edit_distance(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def lcs(a: str, b: str) -> str:
    best, start = 0, 0
    for i in range(len(a)):
        for j in range(i + 1, len(a) + 1):
            if j - i > best and a[i:j] in b:
                best, start = j - i, i
    return a[start:start + best]


def overlap(q: str, t: str):
    c = len(set(q) & set(t))
    acc = c / (len(q) + len(t) - c) if len(q) + len(t) - c else None
    return c / (len(q) + 0.01), c / (len(t) + 0.01), acc


def close_lead(suggestion: str, typed: str, least: int):
    """The shortest lead of two or more words, from where ``typed`` starts, that is within two edits of it."""
    _, found, rest = suggestion.partition(typed)
    tail = found + rest
    ends = [m.end() for m in re.finditer(r"\s+|\S+", tail)] if found else []
    return next((tail[:end] for end in ends[1:] if end >= least and edit_distance(tail[:end], typed) <= 2), typed)


def rewrite(prefix: str, q) -> str:
    typed = re.sub(r"^[.:](?=..)", "", prefix, flags=re.S).removeprefix("%2c")
    texts = [text for text, *_ in ranked(parse_suggestions(q))]
    if len(texts) < 2:
        return close_lead(texts[0], typed, len(typed) + 1) if texts else typed
    common = lcs(*texts[:2])
    allowed = 4 if re.search("[a-z]", typed) else 1
    if common and edit_distance(typed, common) <= allowed:
        return common
    return close_lead(common, typed, 0) if len(common) > len(typed) else typed


def median(values):
    return statistics.median(values) if values else None


def isclose(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def profile_groups(line: str) -> dict[str, list[str]]:
    """Profile line to {name: tokens}; the first group of a repeated name wins."""
    out = {}
    for group in line.split("|"):
        name, _, rest = group.partition(" ")
        out.setdefault(name, [t for t in rest.split(" ") if t != ""])
    return out


def field_entry(field: int, text: str, bins: int = 1_000_000) -> str:
    return f"{field}:{int(hashlib.md5(text.encode('utf8')).hexdigest(), 16) % (bins - 1) + 1}:1"
