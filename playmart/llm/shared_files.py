"""Plain files in the cluster's shared storage, opened from any task.

Spark writes tables itself; archives and token files have formats of their own, so
tasks write them through ``pyarrow.fs``. Every attempt of a task writes a file of a
name of its own and reports that name in its rows. A file counts only once Spark has
stored those rows, so lost or repeated attempts leave nothing that a reader sees.
"""

from __future__ import annotations

from pyspark import TaskContext


def _opened(path: str):
    from pyarrow import fs

    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def new_file(folder: str, ending: str) -> tuple[str, object]:
    """Path and open stream of a new file of this task attempt."""
    task = TaskContext.get()
    path = f"{folder}/part-{task.partitionId():06d}-{task.taskAttemptId()}{ending}"
    system, name = _opened(path)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    return path, system.open_output_stream(name, compression=None)


def open_file(path: str):
    """A stored file, open for reads at any position."""
    system, name = _opened(path)
    return system.open_input_file(name)
