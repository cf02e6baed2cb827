"""Sets of tables that are published atomically, so that readers never mix results from different models."""

from hashlib import sha256

from shelfrank.paths import SharedPath

_STARTED_MARKER = "_STARTED"
_PUBLISHED_MARKER = "_PUBLISHED"


class Releases:
    """Numbered directories under ``root/releases``. A release is visible once its ``_PUBLISHED`` marker exists."""

    def __init__(self, root: SharedPath):
        self._folder = root / "releases"

    def current(self) -> SharedPath:
        """Return the path of the latest published release."""
        for name in reversed(self._names()):
            if (self._folder / name / _PUBLISHED_MARKER).exists():
                return self._folder / name
        raise FileNotFoundError(f"nothing has been published under {self._folder}")

    def has_current(self) -> bool:
        return any(
            (self._folder / name / _PUBLISHED_MARKER).exists()
            for name in reversed(self._names())
        )

    def draft(self, fingerprint: str) -> SharedPath:
        """Resume the latest release if it is unpublished and has the same inputs and settings, or start a new one."""
        names = self._names()
        fingerprint_marker = f"_FROM-{sha256(fingerprint.encode()).hexdigest()}"
        if names and {fingerprint_marker, _PUBLISHED_MARKER}.intersection(
            (self._folder / names[-1]).names()
        ) == {fingerprint_marker}:
            return self._folder / names[-1]
        draft = self._folder / f"{int(names[-1]) + 1 if names else 1:08d}"
        if not (draft / _STARTED_MARKER).claim():
            raise RuntimeError(f"another cycle has just started {draft}")
        (draft / fingerprint_marker).claim()
        return draft

    def publish(self, draft: SharedPath) -> None:
        (draft / _PUBLISHED_MARKER).mark()

    def _names(self) -> list[str]:
        return [name for name in self._folder.names() if name.isdigit()]
