"""The library stands on its own and never deletes what it did not write."""

import pathlib
import re

ROOT = pathlib.Path(__file__).resolve().parents[1]


def _sources(*folders):
    for folder in folders:
        yield from (ROOT / folder).rglob("*.py")


def test_library_and_tests_do_not_import_the_entry_module_or_checks():
    pattern = re.compile(r"^\s*(from|import)\s+(_checks|__spark_entry__)\b", re.M)
    offenders = [str(p.relative_to(ROOT)) for p in _sources("shoplens", "tests")
                 if pattern.search(p.read_text())]
    assert offenders == []


def test_library_writes_never_overwrite():
    offenders = [str(p.relative_to(ROOT)) for p in _sources("shoplens")
                 if 'mode("overwrite")' in p.read_text()]
    assert offenders == []


def test_no_comments_silence_linters():
    offenders = [str(p.relative_to(ROOT)) for p in _sources("shoplens", "tests")
                 if re.search(r"#\s*(noqa|type:\s*ignore|pylint:|fmt:)", p.read_text())]
    assert offenders == []
