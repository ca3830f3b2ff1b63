"""Message files: unchanged content, plain folders, and batches that count once."""

from __future__ import annotations

import os

import pytest

from citytrace.sinks import message_files
from citytrace.sinks.message_files import MessageWriter, read_messages, write_messages

# Made-up messages with everything that a text file could damage.
MESSAGES = [b"plain", b"", b"two\nlines", b"\n", b"ends with a break\n", b"\r\n\r", b"\xff\x00 bytes", "粤B1,深圳".encode(), b'{"a": "b\\n"}']


def rows_of(spark, values, folder="topic/2024/04/01"):
    return spark.createDataFrame([(f"{folder}/{k % 2}", k, bytearray(v)) for k, v in enumerate(values)], "folder string, offset long, value binary")


def found(spark, path):
    return sorted((r.folder, bytes(r.value)) for r in read_messages(spark, path).collect())


def test_messages_are_read_back_byte_for_byte(spark, scratch_dir):
    path = f"{scratch_dir}/m"
    write_messages(rows_of(spark, MESSAGES * 5).repartition(3), path, order=["offset"], records_per_file=4)
    assert found(spark, path) == sorted((f"topic/2024/04/01/{k % 2}", v) for k, v in enumerate(MESSAGES * 5))
    names = os.listdir(f"{path}/topic/2024/04/01/0")
    assert len(names) >= 6 and all(n.endswith(".txt") for n in names)
    text = spark.read.text(f"{path}/topic/2024/04/01/1").where("value = 'plain'").count()
    assert text == sum(k % 2 for k, v in enumerate(MESSAGES * 5) if v == b"plain")


def test_a_batch_counts_once(spark, scratch_dir):
    path = f"{scratch_dir}/m"
    for batch in ("s-0", "s-1", "s-1", "s-0"):
        write_messages(rows_of(spark, [batch.encode()]), path, batch)
    assert [v for _, v in found(spark, path)] == [b"s-0", b"s-1"]
    assert len([n for n in os.listdir(f"{path}/topic/2024/04/01/0") if not n.endswith(".crc")]) == 2


@pytest.mark.parametrize("step", ["move to the list", "name the files"])
def test_an_interrupted_commit_is_finished(spark, scratch_dir, monkeypatch, step):
    path = f"{scratch_dir}/m"
    writer = MessageWriter(path, "s-0", 10)
    task = writer.write(iter(rows_of(spark, MESSAGES).toArrow().to_batches()))
    with monkeypatch.context() as patched:
        patched.setattr(MessageWriter, "_name_files", lambda *a: 1 / 0)
        if step == "move to the list":
            patched.setattr(message_files.json, "dumps", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            writer.commit([task])
    write_messages(rows_of(spark, MESSAGES), path, "s-0")
    assert found(spark, path) == sorted((f"topic/2024/04/01/{k % 2}", v) for k, v in enumerate(MESSAGES))


def test_folders_stay_below_the_path(spark, scratch_dir):
    with pytest.raises(Exception, match="not a folder for messages"):
        write_messages(rows_of(spark, [b"x"], "a/../.."), f"{scratch_dir}/m")
    write_messages(rows_of(spark, []), f"{scratch_dir}/empty")
    assert found(spark, f"{scratch_dir}/empty") == []
