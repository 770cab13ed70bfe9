"""Shipping the library to executors."""

import zipfile

from vitrine.config import ship


def test_archive_holds_the_library(spark):
    names = zipfile.ZipFile(ship(spark)).namelist()
    assert "vitrine/config.py" in names and "vitrine/operators/search.py" in names
