"""Parse and discover Hive-style (key=value) partition folders."""

from collections.abc import Sequence
from urllib.parse import unquote

from jobtide.sources.storage import SharedPath

Partition = tuple[str | None, ...]

NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def parse_partition_path(path: str) -> Partition:
    """Parse the partition values from a path such as 'ano=2020/mes=1'."""
    values = (segment.partition("=")[2] for segment in path.split("/") if segment)
    return tuple(None if value == NULL_FOLDER else unquote(value) for value in values)


def partition_folders(
    root: SharedPath, keys: Sequence[str]
) -> dict[Partition, SharedPath]:
    """Map each partition under `root` to its folder, without listing its data files."""
    paths = [""]
    for key in keys:
        children = ((path, name) for path in paths for name in (root / path).entries())
        paths = [
            f"{path}/{name}".lstrip("/")
            for path, name in children
            if name.startswith(f"{key}=")
        ]
    return {parse_partition_path(path): root / path for path in paths}


def discover_partition_keys(folder: SharedPath) -> tuple[str, ...]:
    """Infer the partition keys from the deepest key=value path under `folder`."""
    subdirs = [
        name
        for name, entry in folder.entries().items()
        if "=" in name and not entry.is_file
    ]
    candidates = (
        (unquote(name.partition("=")[0]), *discover_partition_keys(folder / name))
        for name in subdirs
    )
    return max(candidates, key=len, default=())
