"""Fault injection helpers: interrupt a write, or corrupt files that a job should not read."""

from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest

from candlemill.sources.tables import VersionedFolder


@contextmanager
def stopped_while_writing(table_name, version=None):
    """Interrupt a write to the table, leaving partial output, and assert that the block fails."""
    original_write = VersionedFolder.write

    def failing_write(folder, writer, kind, number=None):
        write_version = len(folder.versions()) if number is None else number
        if Path(folder.path).name != table_name or version not in (None, write_version):
            return original_write(folder, writer, kind, number)
        # Simulate the truncated file that a killed task would leave behind.
        partial_dir = Path(folder.path, f"write={write_version:06d}-full-dead")
        partial_dir.mkdir(parents=True, exist_ok=True)
        (partial_dir / "part-00000.parquet").write_text("cut off")
        raise InterruptedError("stopped by the test")

    with patch.object(VersionedFolder, "write", failing_write):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def unreadable_except(table_dir, *partitions):
    """Temporarily corrupt Parquet files outside the given partitions so that reading them fails."""
    files = [
        file
        for file in table_dir.rglob("*.parquet")
        if file.parent.name not in partitions
    ]
    original_contents = [file.read_bytes() for file in files]
    assert files
    for file, content in zip(files, original_contents):
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in zip(files, original_contents):
        file.write_bytes(content)
