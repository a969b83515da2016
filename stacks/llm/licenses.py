"""Licence notices in texts, found through a positional index of rare words.

Each notice is indexed by its words with the highest inverse document
frequency.  Where a text holds such words at the same distances, the notice
may start at the place they agree on; it counts if its key phrase stands
there word for word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stacks.llm.words import ALPHANUMERIC, hash_phrase, hash_words, text_slices

#: Phrases that count wherever they stand, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices as (label, text, key phrase within it).
NOTICES = (
    ("mit", "Released under the MIT License", "MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
     "free of charge to any person obtaining a copy"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", "Apache License Version 2 0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", "source and binary forms with or without modification"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "CC BY NC"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", "CC BY SA"),
    ("cc0", "dedicated to the public domain under CC0 1.0 Universal", "CC0 1 0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3", "GNU General Public License"),
    ("lgpl", "licensed under the GNU Lesser General Public License", "GNU Lesser General Public License"),
    ("agpl", "licensed under the GNU Affero General Public License", "GNU Affero General Public License"),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
     "for any purpose with or without fee"),
    ("unlicense", "This is free and unencumbered software released into the public domain", "free and unencumbered software"),
)
#: Rare words of each notice that are looked up.
LOOKED_UP = 3


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Return one row per text with its licence labels.

    Columns: doc_id, n_words, n_base (places of the fixed phrases), first_word
    and last_word (the smallest and largest start of such a place, null if
    none), base_labels, labels (those of notices too; both distinct, sorted
    and comma-joined) and score, the largest share of a notice's words found
    in place, 1 for a fixed phrase.  Words are runs of letters and digits,
    A-Z in lower case.  A null or empty text has no words and no labels.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    vocabulary = np.unique(np.concatenate([hash_phrase(text, ALPHANUMERIC) for _, text, _ in NOTICES]))
    held = texts.select("text").mapInArrow(lambda b: _holders(b, vocabulary), "word int, texts long").groupBy("word").agg(F.sum("texts")).collect()
    frequency = np.zeros(len(vocabulary), np.int64)
    for word, n in held:
        frequency[word] = n
    index = NoticeIndex(vocabulary, frequency)
    return texts.mapInArrow(lambda b: _scanned(b, index),
                            "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def _holders(batches: Iterable[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How many texts of this task hold each word of the notices."""
    total = np.zeros(len(vocabulary), np.int64)
    for batch in batches:
        for _, data, bounds in text_slices(batch.column("text")):
            words, first = hash_words(data, bounds, ALPHANUMERIC)
            at, word = _look_up(words, vocabulary)
            text = np.searchsorted(first, at, side="right")
            total += np.bincount(np.unique(text * len(vocabulary) + word) % len(vocabulary), minlength=len(vocabulary))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["word", "texts"])


def _look_up(words: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words that are in the vocabulary, and their numbers there."""
    marked = np.zeros(1 << 16, dtype=bool)
    marked[vocabulary >> np.uint64(48)] = True
    at = np.flatnonzero(marked[words >> np.uint64(48)])
    number = np.minimum(np.searchsorted(vocabulary, words[at]), len(vocabulary) - 1)
    same = vocabulary[number] == words[at]
    return at[same], number[same]


class NoticeIndex:
    """Postings (notice, position) of each notice's rarest words."""

    def __init__(self, vocabulary: np.ndarray, frequency: np.ndarray) -> None:
        self.vocabulary = vocabulary
        self.notices = [hash_phrase(text, ALPHANUMERIC) for _, text, _ in NOTICES]
        self.keys = []
        self.postings: dict[int, list[tuple[int, int]]] = {}
        self.needed = []
        for number, (words, (_, _, phrase)) in enumerate(zip(self.notices, NOTICES)):
            key = hash_phrase(phrase, ALPHANUMERIC)
            self.keys.append((next(i for i in range(len(words)) if np.array_equal(words[i: i + len(key)], key)), key))
            inside = range(self.keys[-1][0], self.keys[-1][0] + len(key))
            rare = sorted(inside, key=lambda i: (frequency[np.searchsorted(vocabulary, words[i])], i))[:LOOKED_UP]
            self.needed.append(len(rare))
            for place in rare:
                self.postings.setdefault(int(np.searchsorted(vocabulary, words[place])), []).append((number, place))
        self.rare = np.zeros(len(vocabulary), dtype=bool)
        self.rare[list(self.postings)] = True

    def find(self, words: np.ndarray, at: np.ndarray, number: np.ndarray) -> list[tuple[int, int, float]]:
        """(notice, start, share of its words in place) for the words of one or more texts."""
        starts: dict[tuple[int, int], int] = {}
        for place, word in zip(at.tolist(), number.tolist()):
            for notice, offset in self.postings[word]:
                starts[notice, place - offset] = starts.get((notice, place - offset), 0) + 1
        found = []
        for (notice, start), votes in starts.items():
            offset, key = self.keys[notice]
            if votes == self.needed[notice] and np.array_equal(words[start + offset: start + offset + len(key)], key):
                whole = self.notices[notice]
                a, b = max(0, -start), min(len(whole), len(words) - start)
                found.append((notice, start + offset, float((words[start + a: start + b] == whole[a:b]).sum() / len(whole))))
        return found


def _scanned(batches: Iterable[pa.RecordBatch], index: NoticeIndex) -> Iterator[pa.RecordBatch]:
    phrases = [(hash_phrase(p, ALPHANUMERIC), label) for p, label in PHRASES.items()]
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    for batch in batches:
        out: list[tuple] = []
        for _, data, bounds in text_slices(batch.column("text")):
            words, first = hash_words(data, bounds, ALPHANUMERIC)
            rows = [[int(b - a), 0, None, None, set(), set(), 0.0] for a, b in zip(first[:-1], first[1:])]
            for key, label in phrases:
                n = max(0, len(words) - len(key) + 1)
                hit = np.flatnonzero(words[:n] == key[0])
                for k in range(1, len(key)):
                    hit = hit[words[hit + k] == key[k]]
                text = np.searchsorted(first, hit, side="right") - 1
                inside = hit + len(key) <= first[text + 1]
                for i, place in zip(text[inside].tolist(), (hit - first[text])[inside].tolist()):
                    row = rows[i]
                    row[1] += 1
                    row[2] = place if row[2] is None else min(row[2], place)
                    row[3] = place if row[3] is None else max(row[3], place)
                    row[4].add(label)
                    row[6] = 1.0
            at, number = _look_up(words, index.vocabulary)
            at, number = at[index.rare[number]], number[index.rare[number]]
            text = np.searchsorted(first, at, side="right") - 1
            cuts = np.flatnonzero(np.r_[True, text[1:] != text[:-1]]) if len(text) else []
            for a, b in zip(cuts, [*cuts[1:], len(text)]):
                i = int(text[a])
                own = words[first[i]: first[i + 1]]
                for notice, _, share in index.find(own, at[a:b] - first[i], number[a:b]):
                    rows[i][5].add(NOTICES[notice][0])
                    rows[i][6] = max(rows[i][6], share)
            out += [(*r[:4], ",".join(sorted(r[4])), ",".join(sorted(r[4] | r[5])), r[6]) for r in rows]
        kinds = [pa.int64()] * 4 + [pa.string(), pa.string(), pa.float64()]
        columns = zip(*out) if out else [[] for _ in kinds]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(list(c), t) for c, t in zip(columns, kinds))], names=["doc_id", *names])
