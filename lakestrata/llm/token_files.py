"""Token files: flat unsigned integers with 64-bit document offsets.

Every file holds the documents of one range of keys:

* ``<name>.tokens``  - the token ids, little-endian uint16 when the vocabulary fits, else uint32
* ``<name>.offsets`` - little-endian uint64, one more than documents: where each one begins
* ``<name>.keys``    - an Arrow file with the documents' keys

The manifest lists the files in key order with the number of tokens and documents before each.
All three kinds can be memory-mapped.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.llm.batches import pieces

# Distinct pieces of text whose ids one task remembers.
CACHED_PIECES = 300_000
ENCODED_AT_ONCE = 5_000


class Encoder:
    """Encodes texts with a tokenizer file of the tokenizers library.

    A byte-level tokenizer never merges across a lone space or line break between two other
    characters, nor between a letter or digit and a comma or full stop. There, texts are cut and
    each distinct piece is encoded once. Texts in which a cut would fall elsewhere, and texts for
    other kinds of tokenizer, are encoded whole."""

    #: Stand for a comma and a full stop before white space.
    MARKS = {"\1": ",", "\2": "."}
    #: Begin pieces that follow no space: at a line break, at a text's start, and the marks.
    LEADS = "\n\0\1\2"

    def __init__(self, path: str):
        # A task has one core; threads of its own would only hold more memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        steps = self.tokenizer.pre_tokenizer
        split = json.loads(steps.__getstate__()) if steps else {}
        self.cuts = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                     and not split.get("add_prefix_space") and self.tokenizer.normalizer is None)
        self.whole = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()] + ["\0", *self.MARKS]
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[i for t, i in vocabulary.items() if t.startswith("\u0120")]] = True
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts, self.lengths = (np.zeros(0, np.int64) for _ in range(3))
        self.wordlike = np.zeros(0, bool)
        self._learn(list(self.MARKS))

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for s in range(0, len(texts), ENCODED_AT_ONCE) for e in
                self.tokenizer.encode_batch_fast(texts[s:s + ENCODED_AT_ONCE], add_special_tokens=False)]

    def _learn(self, new: list[str]) -> None:
        """Remember new pieces; those at which a text can't be cut get length -1."""
        spaced, other, unsafe = [], [], []
        for u in new:
            p = u[1:] if u[:1] in ("\n", "\0") else u
            (unsafe if not p or p != p.strip() else other if u[0] in self.LEADS else spaced).append(u)
        # Pieces after a space are encoded together: only the first token of each holds its space.
        together = [" " + " ".join(spaced[s:s + ENCODED_AT_ONCE]) for s in range(0, len(spaced), ENCODED_AT_ONCE)]
        alone = [self.MARKS.get(u) or u.lstrip("\0") for u in other]
        ids = [np.array(i, np.int64) for i in self._encode(together)]
        lengths = [np.diff(np.flatnonzero(self.spaced[i]), append=len(i)) for i in ids]
        single = self._encode(alone)
        lengths += [np.array([len(i) for i in single], np.int64), np.full(len(unsafe), -1)]
        ids.append(np.fromiter((x for i in single for x in i), np.int64))
        lengths = np.concatenate(lengths)
        ends = len(self.ids) + np.cumsum(np.maximum(lengths, 0))
        new = spaced + other + unsafe
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.ids = np.concatenate([self.ids, *ids])
        self.starts = np.concatenate([self.starts, ends - np.maximum(lengths, 0)])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.wordlike = np.concatenate([self.wordlike, [u[-1:].isalnum() for u in new]])

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        cut = [self.cuts and t != "" and not any(w in t for w in self.whole) for t in texts]
        parts: list[str] = []
        counts = []
        for text, ok in zip(texts, cut):
            own = ("\0" + text).replace("\n", " \n").replace(", ", " \1 ").replace(". ", " \2 ").split(" ") \
                if ok else []
            counts.append(len(own))
            parts += own
        if len(self.known) > CACHED_PIECES:
            self._forget()
        at = np.fromiter(map(self.known.get, parts, repeat(-1)), np.int64, len(parts))
        missing = np.flatnonzero(at < 0).tolist()
        if missing:
            self._learn(list(dict.fromkeys(parts[i] for i in missing)))
            at[missing] = [self.known[parts[i]] for i in missing]
        lengths = self.lengths[at]
        # A mark after another symbol belongs to the same token.
        lengths[1:][(at[1:] < len(self.MARKS)) & ~self.wordlike[at[:-1]]] = -1
        bounds = np.concatenate([[0], np.cumsum(counts)])
        bad = np.concatenate([[0], np.cumsum(lengths < 0)])
        lengths = np.maximum(lengths, 0)
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        if total:
            ids = self.ids[np.repeat(self.starts[at] - (ends - lengths), lengths) + np.arange(total)]
        else:
            ids = np.zeros(0, np.int64)
        edges = np.concatenate([[0], ends])[bounds]
        out = [ids[s:e] for s, e in zip(edges, edges[1:])]
        whole = [i for i, ok in enumerate(cut) if not ok or bad[bounds[i + 1]] > bad[bounds[i]]]
        for i, own in zip(whole, self._encode([texts[i] for i in whole])):
            out[i] = np.array(own, np.int64)
        return out


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    """Kept by the worker process, so that its next task knows the pieces already."""
    return Encoder(path)


def _filesystem(path: str):
    from pyarrow import fs

    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode all texts, write them in ascending key order and return the manifest.

    ``folder`` is a new folder on storage that all executors share. ``end_id`` closes every
    document; a null or empty text is that id alone. Null keys come first and documents with
    equal keys stay next to each other, in the order of their texts.

    Manifest columns: file, width (bytes an id), docs, tokens, first_doc, first_token. Each
    task writes under a name of its own, so files of lost or repeated attempts are never listed.
    """
    spark = docs.sparkSession
    ranged = (docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
              .repartitionByRange("key").sortWithinPartitions("key", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = _encoder(tokenizer)
        top = max(encode.tokenizer.get_vocab_size() - 1, end_id)
        kind = np.dtype("<u2" if top < 1 << 16 else "<u4")
        store, root = _filesystem(folder)
        store.create_dir(root, recursive=True)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}"
        done = docs_done = 0
        keys_out = None
        with store.open_output_stream(f"{root}/{name}.tokens") as ids_out, \
                store.open_output_stream(f"{root}/{name}.offsets") as offsets_out:
            offsets_out.write(np.zeros(1, "<u8").tobytes())
            for batch in batches:
                for piece in pieces(batch):
                    found = encode(piece.column("text").to_pylist())
                    ends = done + np.cumsum([len(i) + 1 for i in found], dtype=np.uint64)
                    flat = np.full(int(ends[-1]) - done, end_id, kind)
                    mask = np.ones(len(flat), bool)
                    mask[ends.astype(np.int64) - 1 - done] = False
                    flat[mask] = np.concatenate(found)
                    ids_out.write(flat.tobytes())
                    offsets_out.write(ends.astype("<u8").tobytes())
                    keys = piece.select(["key"])
                    keys_out = keys_out or pa.ipc.new_file(
                        store.open_output_stream(f"{root}/{name}.keys"), keys.schema)
                    keys_out.write_batch(keys)
                    done, docs_done = int(ends[-1]), docs_done + len(found)
        if keys_out:
            keys_out.close()
            yield pa.RecordBatch.from_pydict({
                "part": [part], "file": [f"{folder}/{name}"], "width": [kind.itemsize],
                "docs": [docs_done], "tokens": [done]})

    listed = ranged.mapInArrow(run, "part long, file string, width long, docs long, tokens long")
    listed.write.mode("error").parquet(f"{folder}/files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{folder}/files").select(
        "file", "width", "docs", "tokens",
        F.coalesce(F.sum("docs").over(before), F.lit(0)).alias("first_doc"),
        F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first_token"))


def _view(store, path: str) -> pa.Buffer:
    """A file's bytes, memory-mapped where the storage is a file system."""
    from pyarrow import fs

    if isinstance(store, fs.LocalFileSystem):
        return pa.memory_map(path).read_buffer()
    with store.open_input_file(path) as f:
        return f.read_buffer()


def map_token_files(manifest: DataFrame, schema: str, key: str,
                    fn: Callable[[np.ndarray], dict]) -> DataFrame:
    """Read token files back: (key, start, n_tokens) and what ``fn`` makes of each document's ids.

    ``start`` counts the ids of all documents before it in all files. ``schema`` names the key's
    type and the fields that ``fn`` returns, as in ``"doc_id long, first int"``."""
    from pyspark.sql import types as T

    fields = T.StructType.fromDDL(schema)
    result = T.StructType([fields[0], T.StructField("start", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), *fields[1:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            store, path = _filesystem(row["file"])
            ids = np.frombuffer(_view(store, f"{path}.tokens"), f"<u{row['width']}")
            offsets = np.frombuffer(_view(store, f"{path}.offsets"), "<u8").astype(np.int64)
            keys = pa.ipc.open_file(pa.BufferReader(_view(store, f"{path}.keys")))
            at = 0
            for i in range(keys.num_record_batches):
                names = keys.get_batch(i).column(0)
                own = offsets[at:at + len(names) + 1]
                made = [fn(ids[s:e]) for s, e in zip(own, own[1:])]
                columns = {key: names, "start": own[:-1] + row["first_token"], "n_tokens": np.diff(own)}
                columns |= {f.name: [m[f.name] for m in made] for f in fields[1:]}
                yield pa.RecordBatch.from_pydict(columns)
                at += len(names)

    files = manifest.count()
    return manifest.repartition(max(1, files)).mapInArrow(run, result)


def checksums(manifest: DataFrame, key: str = "doc_id", key_type: str = "long") -> DataFrame:
    """CRC-32 of every stored document's ids as little-endian 32-bit integers."""
    return map_token_files(manifest, f"`{key}` {key_type}, ids_crc32 long", key,
                           lambda ids: {"ids_crc32": zlib.crc32(ids.astype("<u4").tobytes())})
