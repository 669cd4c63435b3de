"""PyArrow file access for Python code in tasks, where Hadoop file systems are unavailable."""

from urllib.parse import quote

from pyarrow.fs import FileInfo, FileSelector, FileSystem


def resolve_arrow_path(full_path: str) -> tuple[FileSystem, str]:
    """Resolve a location with a scheme to a file system and path. Supports local files, HDFS, S3, GCS and Azure."""
    scheme, _, rest = full_path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def list_visible_files(full_path: str) -> dict[str, FileInfo]:
    """List files recursively by relative path, skipping those Spark treats as hidden. A single-file input has key ``""``."""
    fs, root = resolve_arrow_path(full_path)
    if (root_info := fs.get_file_info(root)).is_file:
        return {"": root_info}
    entries = {
        info.path[len(root) + 1 :]: info
        for info in fs.get_file_info(FileSelector(root, recursive=True))
    }
    return {
        path: info
        for path, info in entries.items()
        if info.is_file and "/." not in f"/{path}".replace("/_", "/.")
    }
