"""Fault injection helpers that simulate a job crashing at a chosen point."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from skyledger.storage.files import Folder


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopped_at_commit(table_name: str, renames: int = 0) -> Iterator[None]:
    """Fail a table's commit after its files are staged and ``renames`` renames have succeeded."""
    original_rename = Folder.rename
    rename_counter = count()

    def rename_or_fail(folder: Folder, name: str, new_name: str) -> None:
        is_commit_rename = folder.path.endswith(
            f"/{table_name}"
        ) and not name.startswith("_draft")
        if is_commit_rename and next(rename_counter) >= renames:
            raise Stopped(table_name)
        original_rename(folder, name, new_name)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "rename", rename_or_fail)
        yield
