import datetime as dt
import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)



@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from stacks.session import build_session, use_checkpoint_dir_if_unset

    session = build_session("local[4]", 4, "tests")
    use_checkpoint_dir_if_unset(session, str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def make_library(spark):
    """Build a Library from small lists of row tuples; unnamed tables are empty."""

    from stacks.model import SCHEMAS, TABLES, Library

    def build(**rows) -> Library:
        return Library(**{t: spark.createDataFrame(rows.get(t, []), SCHEMAS[t]) for t in TABLES})

    return build


T0 = dt.datetime(2026, 7, 1, 9, 0, 0)


def seed_rows() -> dict:
    """The small catalog the library ships with: 6 books, 3 branches, 4 faculties, 2 users."""
    return {
        "publishers": [(1, "Питер"), (2, "БХВ-Петербург"), (3, "O'Reilly Media")],
        "authors": [(1, "Роберт Мартин"), (2, "Эрик Фримен"), (3, "Владстон Феррейра Фило"),
                    (4, "Федор Достоевский"), (5, "Лев Толстой"), (6, "Мартин Клеппман")],
        "branches": [(1, "Центральный филиал"), (2, "Северный филиал"), (3, "Южный филиал")],
        "faculties": [(1, "ФКН"), (2, "Экономический"), (3, "Исторический"), (4, "Юридический")],
        "app_users": [
            (1, "Администратор библиотеки", "admin@example.com", "seed-admin", "0" * 64, "admin", None, T0),
            (2, "Иван Петров", "student@example.com", "seed-client", "1" * 64, "client", 1, T0),
        ],
        "books": [
            (1, "Чистый код", 2008, 464, 35, dec("2200"), 1),
            (2, "Head First Design Patterns", 2020, 694, 120, dec("3500"), 3),
            (3, "Grokking Algorithms", 2016, 256, 150, dec("2900"), 2),
            (4, "Преступление и наказание", 1866, 592, 10, dec("900"), 1),
            (5, "Война и мир", 1869, 1225, 15, dec("1200"), 1),
            (6, "Designing Data-Intensive Applications", 2017, 616, 90, dec("4200"), 3),
        ],
        "book_authors": [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 6)],
        "inventory": [(1, 1, 1, 9, 0), (2, 1, 2, 4, 0), (3, 2, 1, 6, 0), (4, 3, 3, 8, 0), (5, 4, 1, 12, 0),
                      (6, 5, 2, 7, 0), (7, 6, 3, 5, 0)],
        "book_faculty": [(1, 1, 1), (2, 1, 1), (3, 3, 1), (4, 1, 3), (5, 2, 3), (6, 3, 2)],
    }


def dec(text: str):
    import decimal

    return decimal.Decimal(text).quantize(decimal.Decimal("0.01"))


@pytest.fixture(scope="session")
def seed(make_library):
    return make_library(**seed_rows())
