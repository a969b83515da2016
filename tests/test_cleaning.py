"""The clean load against a plain load that takes one row after the other."""

import datetime as dt
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from stacks import jobs, load_library
from stacks.model import PRIMARY_KEYS
from stacks.operators import cleaning, quality

T0 = dt.datetime(2026, 7, 1, 9, 0, 0)


def breaks_check(name, row):
    if any(row[c] is None for c in quality.NOT_NULL.get(name, ())):
        return True
    known = {c: v for c, v in row.items() if v is not None}
    low, high = quality.RANGE.get(name, {}).get("publication_year", (0, 0))
    return (any(len(known.get(c, "")) > n for c, n in quality.MAX_LENGTH.get(name, {}).items())
            or any(c in known and known[c] not in allowed for c, allowed in quality.ALLOWED.get(name, {}).items())
            or (high and not low <= known.get("publication_year", low) <= high)
            or any(known.get(c, least) < least for c, least in quality.MINIMUM.get(name, {}).items()))


def plain_load(tables):
    """(rows by table, outcomes by table and key) for lists of row dicts."""
    clean, outcomes, place = {}, {}, {}
    for name in cleaning.LOAD_ORDER:
        key = PRIMARY_KEYS[name]
        distinct = list({tuple(r.items()): r for r in tables[name]}.values())
        accepted, holders, place[name] = [], {}, {}
        for stored in sorted(distinct, key=lambda r: [r[k] if r[k] is not None else -1 for k in key]):
            row, row_key = dict(stored), (name, "|".join(str(stored[k]) for k in key))
            if breaks_check(name, row):
                outcomes[row_key] = "rejected_check"
                continue
            links = [(c, parent) for child, c, parent, _ in quality.REFERENCES if child == name and row[c] is not None]
            if any(row[c] not in place[parent] for c, parent in links):
                outcomes[row_key] = "rejected_reference"
                continue
            row.update({c: place[parent][row[c]] for c, parent in links})
            keys = [(k, tuple(row[c] for c in k)) for table, k in quality.UNIQUE_KEYS if table == name]
            same = min((holders[k] for k in keys if k in holders), default=None)
            if same is None:
                same = len(accepted)
                accepted.append(row)
                holders.update(dict.fromkeys(keys, same))
            else:
                outcomes[row_key] = "merged"
                for counter in cleaning.ADDED_UP.get(name, ()):
                    accepted[same][counter] += row[counter]
            place[name][stored[key[0]]] = accepted[same][key[0]]
        clean[name] = accepted
    return clean, outcomes


def check(lib, tables):
    load = cleaning.clean_load(lib)
    clean, outcomes = plain_load(tables)
    assert {(r.table_name, r.row_key): r.outcome for r in load.quarantine.collect()} == outcomes
    for name in cleaning.LOAD_ORDER:
        got = Counter(tuple(r) for r in load.library.table(name).collect())
        assert got == Counter(tuple(r.values()) for r in clean[name]), name
    for audit in (quality.audit_checks, quality.audit_unique, quality.audit_references):
        assert audit(load.library).count() == 0
    return outcomes


def test_sample_tables_equal_a_row_by_row_load(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    tables = {name: pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist() for name in cleaning.LOAD_ORDER}
    assert set(check(load_library(spark, folder), tables).values()) == {"rejected_check", "rejected_reference", "merged"}


def test_rejections_cascade_and_references_move(make_library):
    user = lambda i, email, faculty: (i, "Ann Lee", email, "salt", "hash", "client", faculty, T0)
    rows = {
        "faculties": [(1, "Law"), (2, "Law"), (3, "x" * 201)],
        "branches": [(1, "North"), (5, "North")],
        "publishers": [(1, "Press")],
        "authors": [(1, "A"), (2, "A")],
        "app_users": [user(1, "a@b.c", 2), user(2, "d@e.f", 3), user(3, "a@b.c", None)],
        "books": [(1, "Plain", 2000, 10, 0, None, 1), (2, "Old", 1200, 10, 0, None, 1), (3, "Lost", 2000, 10, 0, None, 9)],
        "book_authors": [(1, 2), (1, 1), (1, 1), (2, 1)],
        "inventory": [(1, 1, 5, 2, 1), (2, 1, 1, 3, 4), (3, 2, 1, 1, 0)],
        "book_faculty": [(1, 5, 2), (1, 1, 1), (3, 1, 1)],
        "book_loans": [(1, 3, 1, 5, 2, T0, None), (1, 3, 1, 5, 2, T0, None), (2, 2, 1, 1, None, T0, None)],
    }
    lib = make_library(**rows)
    names = {name: lib.table(name).columns for name in cleaning.LOAD_ORDER}
    outcomes = check(lib, {name: [dict(zip(names[name], r)) for r in rows.get(name, [])] for name in names})
    assert outcomes[("app_users", "2")] == outcomes[("book_loans", "2")] == "rejected_reference"
    load = cleaning.clean_load(lib)
    assert [tuple(r) for r in load.library.inventory.collect()] == [(1, 1, 1, 5, 5)]
    assert [tuple(r)[:5] for r in load.library.book_loans.collect()] == [(1, 1, 1, 1, 1)]


def test_rows_held_back_by_a_merged_row_are_looked_at_again(make_library):
    # 2 "B" shares its id with 2 "A", which is merged into 1; 3 "B" then merges into 2.
    lib = make_library(faculties=[(1, "A"), (2, "A"), (2, "B"), (3, "B")])
    load = cleaning.clean_load(lib)
    assert sorted(tuple(r) for r in load.library.faculties.collect()) == [(1, "A"), (2, "B")]
    assert sorted((r.row_key, r.outcome) for r in load.quarantine.collect()) == [("2", "merged"), ("3", "merged")]


def test_written_tables_can_be_loaded(spark, data_root, tmp_path):
    source, target = os.path.join(data_root, "sf0.001"), str(tmp_path / "clean")
    first = jobs.clean_library_load(spark, source, target)
    assert first.columns == ["table_name", "row_key", "outcome"] and first.count()
    assert jobs.clean_library_load(spark, target).count() == 0
    with pytest.raises(Exception):
        jobs.clean_library_load(spark, source, target)
