"""The library and its tests stand on their own: no imports of the registration module or of the
timing and stand-in folder."""

import os
import re

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _sources(folder):
    for base, _, names in os.walk(os.path.join(ROOT, folder)):
        for n in names:
            if n.endswith(".py"):
                yield os.path.join(base, n)


def test_no_imports_of_registration_or_timing():
    pattern = re.compile(r"^\s*(from|import)\s+(_checks|__spark_entry__)\b", re.M)
    for folder in ("tessera", "tests"):
        for path in _sources(folder):
            with open(path, encoding="utf-8") as fh:
                assert not pattern.search(fh.read()), path
