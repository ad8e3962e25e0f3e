"""Versioned manifest files that list the Parquet directories of an upserted table."""

import json
from dataclasses import asdict, dataclass, field

from tickloom.sources.storage import Location, OwnLocation


@dataclass(frozen=True)
class Manifest:
    """A table version: its schema, data directories, last batch ID per stream and writer metadata."""

    number: int = 0
    schema: dict = field(default_factory=dict)
    parts: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    last_written: str = ""

    def folders(self) -> set[str]:
        """Return the data directories of all partitions."""
        return {data_dir for data_dirs in self.parts.values() for data_dir in data_dirs}

    @property
    def file_name(self) -> str:
        """The manifest's file name, zero-padded to sort by version."""
        return f"{self.number:012}.json"


class ManifestLog:
    """A table's log of manifests, in which the highest version is current."""

    def __init__(self, table: Location):
        self._folder = table / "_manifests"
        self._known = Manifest()

    def current(self) -> Manifest:
        """Return the latest manifest, or an empty one at version 0 if nothing has been written."""
        latest_file = self._folder.last_child("*.json")
        if latest_file not in (None, self._known.file_name):
            self._known = Manifest(
                **json.loads((self._folder / latest_file).read_text())
            )
        return self._known

    def add(self, manifest: Manifest) -> OwnLocation:
        """Commit ``manifest``, or raise ``FileExistsError`` if a concurrent writer committed first."""
        if self.current().number >= manifest.number:
            raise FileExistsError(f"{self._folder.path} was changed by another writer")
        manifest_file = self._folder.create_file(
            manifest.file_name, json.dumps(asdict(manifest))
        )
        self._known = manifest
        return manifest_file
