"""Binary files that tasks write to shared storage."""

from collections.abc import Iterable

from pyspark import TaskContext

from zoneflow.sources.listing import SharedFolder


def write_part(
    folder: SharedFolder, number: int, suffix: str, content: Iterable[bytes]
) -> str:
    """Write the running task's file of this number, and return its name. Names sort in the order of the rows.

    The file appears whole or not at all, and a repeated task replaces it with the same bytes.
    """
    name = f"{TaskContext.get().partitionId():06d}-{number:05d}{suffix}"
    folder.write(name, content)
    return name
