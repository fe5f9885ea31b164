"""Counters keyed by 64-bit hash, stored as sorted arrays in shared files that tasks memory-map."""

import uuid
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs

from panelcast.llm.arrays import argsort_hashes, run_offsets


@dataclass(frozen=True)
class HashTable:
    """A directory of uncompressed Arrow files, one per equal-sized hash range, with ``width`` counters per key."""

    uri: str
    shards: int
    width: int
    _mapped: dict[int, list[np.ndarray]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def __reduce__(self) -> tuple:
        return HashTable, (self.uri, self.shards, self.width)

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        return ((keys >> 32) * np.uint64(self.shards) >> 32).view(np.int64)

    def write(self, shard: int, keys: np.ndarray, counters: np.ndarray) -> None:
        """Write a shard's sorted keys and counter rows. The write is atomic, so task retries are safe."""
        downcast_counters = (
            row.astype(np.min_scalar_type(row.max(initial=0))) for row in counters
        )
        batch = pa.record_batch(
            [keys, *downcast_counters], ["key", *map(str, range(self.width))]
        )
        filesystem, folder = self._open_folder()
        filesystem.create_dir(folder)
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as stream, pa.ipc.new_file(
            stream, batch.schema
        ) as writer:
            writer.write_batch(batch)
        filesystem.move(temp_path, f"{folder}/{shard}.arrow")

    def read(self, shard: int) -> list[np.ndarray]:
        """Read a shard's keys and counters. Mounted files are memory-mapped and cached; remote files are refetched."""
        if shard in self._mapped:
            return self._mapped[shard]
        filesystem, folder = self._open_folder()
        is_mounted = isinstance(filesystem, fs.LocalFileSystem)
        with (pa.memory_map if is_mounted else filesystem.open_input_file)(
            f"{folder}/{shard}.arrow"
        ) as source:
            arrays = [
                column.to_numpy()
                for column in pa.ipc.open_file(source).get_batch(0).columns
            ]
        return self._mapped.setdefault(shard, arrays) if is_mounted else arrays

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return one column of counters per key, with zeros for missing keys."""
        sort_indices = argsort_hashes(keys)
        offsets = run_offsets(keys[sort_indices])
        unique_keys = keys[sort_indices[offsets[:-1]]]
        shards = self.shard_of(unique_keys)
        result = np.zeros((self.width, len(unique_keys)), np.int64)
        for start, stop in pairwise(run_offsets(shards).tolist()):
            shard_keys, *counters = self.read(int(shards[start]))
            if len(shard_keys):
                positions = np.minimum(
                    np.searchsorted(shard_keys, unique_keys[start:stop]),
                    len(shard_keys) - 1,
                )
                result[:, start:stop] = [counter[positions] for counter in counters]
                result[:, start:stop] *= (
                    shard_keys[positions] == unique_keys[start:stop]
                )
        inverse_indices = np.empty(len(keys), np.intp)
        inverse_indices[sort_indices] = np.repeat(
            np.arange(len(unique_keys)), np.diff(offsets)
        )
        return result.take(inverse_indices, axis=1)

    def _open_folder(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.uri.replace("s3a://", "s3://", 1))
