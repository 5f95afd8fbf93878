"""Reference implementations of the jobs as plain DuckDB SQL over the source tables.

The tests compare job output with these statements. Each file is named for what it computes and may
start with a header such as `-- uses: build_assays, release_texts as texts`, which lists, in order,
the files it depends on as CTEs. CTEs shared by several statements are in `steps/`.
"""

from pathlib import Path

_USES_PREFIX = "-- uses:"


class StatementRegistry:
    """Looks up SQL statements by name in this and any extra folders, inlining their dependencies."""

    def __init__(self, *extra_folders: Path):
        folders = [Path(__file__).parent, *extra_folders]
        self._files = {
            file.stem: file for folder in folders for file in folder.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def __getitem__(self, name: str) -> str:
        steps = self._steps(name) | {name: name}
        ctes = ",\n".join(
            f"{cte_name} AS (\n{self._text(file)}\n)"
            for cte_name, file in steps.items()
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _text(self, name: str) -> str:
        return self._files[name].read_text(encoding="utf-8").strip()

    def _steps(self, name: str) -> dict[str, str]:
        """Return a file's transitive dependencies as {CTE name: file}, in topological order."""
        header = self._text(name).partition("\n")[0]
        steps: dict[str, str] = {}
        if header.startswith(_USES_PREFIX):
            for entry in header.removeprefix(_USES_PREFIX).split(","):
                file, _, alias = entry.strip().partition(" as ")
                steps |= self._steps(file) | {alias or file: file}
        return steps
