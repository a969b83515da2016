"""Plain single-process versions of the text and vector operators, for comparison."""

import hashlib
import re
from collections import defaultdict

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")


def components(nodes, pairs):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in pairs:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {n: root(n) for n in nodes}


def shingles(text, width=5):
    words = WORD.findall(lower(text))
    return {tuple(words[i: i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def near_duplicates(rows, percent=75):
    """doc_id -> (set size, component) for (doc_id, text) rows."""
    sets = {doc: shingles(text) for doc, text in rows}
    lists = defaultdict(list)
    for doc, found in sets.items():
        for s in found:
            lists[s].append(doc)
    met = {(a, b) for docs in lists.values() for a in docs for b in docs if a < b}
    links = [(a, b) for a, b in met if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    joined = components(sets, links)
    return {doc: (len(found), joined[doc]) for doc, found in sets.items()}


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def personal_data(text):
    """(counts by kind, kind:start:end list) of the fixed formats."""
    counts, places = [], []
    for kind, (pattern, valid) in FORMATS.items():
        found = [m for m in re.finditer(pattern, text or "") if valid(m.group())]
        counts.append(len(found))
        places += [f"{kind}:{m.start()}:{m.end()}" for m in found]
    return counts, places


def digest(places):
    return hashlib.sha256(",".join(places).encode()).hexdigest()


def phrase_places(text):
    """Word count, starts of the fixed licence phrases, and their labels."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    labels = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    hits = [(i, label) for phrase, label in labels.items() for i in range(len(words))
            if words[i: i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(i for i, _ in hits), sorted({label for _, label in hits})


def vector_links(rows, cosine=0.98):
    """vec_id -> (links, component) for (vec_id, vector, label) rows."""
    usable = [(i, np.array(v, float), label) for i, v, label in rows
              if v and label is not None and None not in v and np.isfinite(np.array(v, float)).all() and np.abs(v).max() > 0]
    pairs = []
    for k, (a, x, p) in enumerate(usable):
        for b, y, q in usable[k + 1:]:
            if p == q and len(x) == len(y) and x @ y / (np.linalg.norm(x) * np.linalg.norm(y)) >= cosine:
                pairs.append((a, b))
    joined = components([r[0] for r in rows], pairs)
    return {r[0]: (sum(r[0] in p for p in pairs), joined[r[0]]) for r in rows}
