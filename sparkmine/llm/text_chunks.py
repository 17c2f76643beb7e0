"""Cut texts where no token can cross, so that encoded chunks can be remembered.

Byte-level tokenizers split a text by a pattern before merging bytes. A single
space between two characters that are not white space always starts a new
match of that pattern, so the text between two such spaces encodes the same
wherever it stands. Most of a corpus is chunks seen before.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterable
from types import ModuleType
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

_CUT = re.compile(r" (?<=\S )(?=\S)")

# Chunks a Python worker remembers, about: the first ones it meets, frequent ones among them.
MAX_REMEMBERED = 150_000


def worker_memory(name: str, make: Callable[[], Any]) -> Any:
    """What ``make`` returned to the first task that asked for ``name`` in this Python worker.

    Spark gives a worker one task after the other. Task code is unpickled anew each time, but modules stay.
    """
    held = sys.modules.setdefault("_sparkmine_worker_memory", ModuleType("_sparkmine_worker_memory")).__dict__
    if name not in held:
        held[name] = make()
    return held[name]


class ChunkEncoder:
    """Encodes texts to little-endian 32-bit ids through a memory of encoded chunks.

    ``encode_new`` takes a list of strings and returns one id sequence for each.
    ``encode_later``, where given, does the same for chunks that start with a space
    and then a character that is not white space; all but a text's first one do.
    About ``most`` chunks are remembered.
    """

    def __init__(self, encode_new: Callable[[list[str]], Iterable[Iterable[int]]],
                 encode_later: Callable[[list[str]], Iterable[Iterable[int]]] | None = None, most: int = MAX_REMEMBERED):
        self.encode_new = encode_new
        self.encode_later = encode_later or encode_new
        self.known: dict[str, bytes] = {}
        self.most = most

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as bytes."""
        cut = [_CUT.split(t) for t in texts]
        heads = self.encode_new([c[0] for c in cut])
        new = list({c for chunks in cut for c in chunks[1:]} - self.known.keys())
        now = {c: np.array(ids, "<u4").tobytes() for c, ids in zip(new, self.encode_later([" " + c for c in new]))}
        if len(self.known) < self.most:
            self.known |= now
            now = {}
        of = (self.known | now if now else self.known).__getitem__
        return [np.array(list(head), "<u4").tobytes() + b"".join(map(of, chunks[1:])) for head, chunks in zip(heads, cut)]


def result_schema(docs: DataFrame, id_col: str, columns: str) -> StructType:
    """A column ``id`` of the type of ``id_col``, then ``columns`` (as in SQL)."""
    return StructType([StructField("id", docs.schema[id_col].dataType), *StructType.fromDDL(columns)])


def in_runs(texts: pa.Array, limit: int = 1 << 20) -> Iterable[list[str]]:
    """The texts (null as empty) in lists of about ``limit`` characters."""
    run, held = [], 0
    for at in range(0, len(texts), 256):
        for t in texts.slice(at, 256).to_pylist():
            run.append(t or "")
            held += len(run[-1])
            if held >= limit:
                yield run
                run, held = [], 0
    if run:
        yield run
