"""Tests for executor file I/O, which uses small batches regardless of directory size."""

import pyarrow as pa

from lotlake.sources import objects


def test_large_directory_is_listed_and_read_in_small_batches(tmp_path):
    (tmp_path / "hour").mkdir()
    for i in range(1500):
        (tmp_path / "hour" / f"{i}.json").write_bytes(b" " * 3000)
    listing_batches = list(
        objects._list_partition(str(tmp_path), [pa.record_batch({"folder": ["hour"]})])
    )
    assert (
        sum(map(len, listing_batches)) == 1500 and max(map(len, listing_batches)) < 1500
    )
    content_batches = list(objects._read_partition(str(tmp_path), listing_batches))
    assert (
        sum(map(len, content_batches)) == 1500
        and max(batch["body"].nbytes for batch in content_batches) < 2 * 1024**2
    )


def test_write_tasks_use_separate_staging_directories_and_clean_up(tmp_path):
    batches = [
        pa.record_batch({"object_key": [f"hour/{name}"], "body": [name.encode()]})
        for name in "ab"
    ]
    tasks = [objects._write_partition(str(tmp_path), [batch]) for batch in batches]
    for task in tasks:
        next(task)
    for num_running, task in zip((2, 1), tasks):
        assert len(list((tmp_path / objects.INCOMING_DIR).iterdir())) == num_running
        assert list(task) == []
    assert list((tmp_path / objects.INCOMING_DIR).iterdir()) == []
    assert {path.name: path.read_text() for path in (tmp_path / "hour").iterdir()} == {
        "a": "a",
        "b": "b",
    }
