"""Executor-side cache of remote files, for readers that need a seekable local file.

All tasks on an executor share one copy. It is stored alongside Spark's spill files, which are
removed when the executor exits. On a cache miss, the task downloads the file again.
"""

import fcntl
import hashlib
import os
import shutil
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from pathlib import Path

from pyarrow.fs import FileSystem

from linked_facets.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Cache size limit. Before a download, least recently used files are evicted to stay within it.
MAX_KEPT_BYTES = 32 << 30


@contextmanager
def fetched(path: str) -> Iterator[Path]:
    """Yield a local copy of a file. Once opened inside the block, it is readable until closed."""
    remote_fs, remote_path = FileSystem.from_uri(path)
    file_info = remote_fs.get_file_info(remote_path)
    cache_dir = Path(
        os.environ["SPARK_LOCAL_DIRS"].partition(",")[0], "fetched"
    ).resolve()
    cache_dir.mkdir(exist_ok=True)
    cache_key = hashlib.sha256(
        f"{path} {file_info.size} {file_info.mtime_ns}".encode()
    ).hexdigest()
    cached_file = cache_dir / f"{cache_key}.copy"
    with _file_lock(cached_file, fcntl.LOCK_EX):
        if not cached_file.exists() or cached_file.stat().st_size != file_info.size:
            with remote_fs.open_input_stream(remote_path, compression=None) as stream:
                _evict_cached_files(cache_dir, MAX_KEPT_BYTES - file_info.size)
                with cached_file.open("wb") as file:
                    shutil.copyfileobj(stream, file, 8 << 20)
        cached_file.touch()
        yield cached_file


@contextmanager
def _file_lock(copy: Path, mode: int) -> Iterator[None]:
    with copy.with_suffix(".lock").open("w") as lock_file:
        fcntl.flock(lock_file, mode)
        yield


def _evict_cached_files(cache_dir: Path, budget_bytes: int) -> None:
    entries = []
    for cached_file in cache_dir.glob("*.copy"):
        with suppress(FileNotFoundError):
            entries.append((cached_file.stat(), cached_file))
    for file_stat, cached_file in sorted(
        entries, key=lambda entry: -entry[0].st_mtime_ns
    ):
        budget_bytes -= file_stat.st_size
        if budget_bytes < 0:
            with suppress(BlockingIOError), _file_lock(
                cached_file, fcntl.LOCK_EX | fcntl.LOCK_NB
            ):
                cached_file.unlink(missing_ok=True)
