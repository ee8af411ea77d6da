"""Token ids of a corpus as flat binary files for memory-mapped training readers.

Each part of the corpus, a range of document ids, becomes three files:

* ``<part>.tokens``: unsigned little-endian token ids, 16 or 32 bits each;
* ``<part>.offsets``: unsigned 64-bit positions, one per document and one at the
  end, of each document's first id within the part;
* ``<part>.documents``: signed 64-bit document ids.

The ``manifest`` table lists the parts in document order with the number of
tokens before each (``base``), so a document's place in the whole corpus is its
part's base plus its offset.

Defined cases: a null text is an empty document, which still gets its end id; rows
that repeat an id stay separate, in order of text; a null id sorts first; an empty
table gives a manifest without parts. Other columns are ignored.
"""

from __future__ import annotations

import re
import uuid
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from prairie.llm.texts import WordCache, find_words, ranges, span_hashes, text_blocks, text_bytes

NULL_ID = np.iinfo(np.int64).min
PART_SCHEMA = "part string, token_bytes int, first_id long, n_documents long, n_tokens long"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"

LATIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PLAIN_WORD = re.compile(f"([{LATIN_LETTERS}]+)([.,;:!?]*)")
PROBE = "Ab, c.D  é9\n'tis"


class WordEncoder:
    """Token ids of texts, encoding each distinct word once per worker.

    For tokenizers that drop white space no token spans two words, so a text's ids
    are its words' ids in order. Words of Latin letters with closing punctuation go
    straight to the tokenizer's merge model; others pass through the whole tokenizer.
    A tokenizer that keeps white space gets whole texts.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        mapped = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(c) for c in range(0x80, 0x100) if re.match(f"[{LATIN_LETTERS}]", chr(c))]
        self._mapped = str.maketrans({c: mapped.pre_tokenize_str(c)[0][0] for c in letters})
        self.by_word = self._whole(PROBE) == [i for word in PROBE.split() for i in self._whole(word)]
        self._direct = self.by_word and all(
            self._whole(word) == self._plain(PLAIN_WORD.fullmatch(word)) for word in ("Ab,", "ÉTÉ", "straße?!", "x")
        )
        self._entries = WordCache(self._add)
        self._ids, self._starts = array("I"), array("q", [0])

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _plain(self, match: re.Match) -> list[int]:
        letters, marks = match.groups()
        letters = letters.lower() if letters.isascii() else letters.lower().translate(self._mapped)
        ids = [t.id for t in self.tokenizer.model.tokenize(letters)]
        return ids + [t.id for t in self.tokenizer.model.tokenize(marks)] if marks else ids

    def _add(self, words: list[str]) -> list[int]:
        """Encode new words; each gets the number of its entry among the stored ids."""
        first = len(self._starts) - 1
        for word in words:
            match = PLAIN_WORD.fullmatch(word) if self._direct else None
            self._ids.extend(self._plain(match) if match else self._whole(word))
            self._starts.append(len(self._ids))
        return list(range(first, first + len(words)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, and the number of ids of each text."""
        if not self.by_word:
            lists = [e.ids for e in self.tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False)]
            return np.array([i for ids in lists for i in ids], dtype=np.uint32), np.array([len(x) for x in lists])
        if self._entries.full():
            self._entries.clear()
            self._ids, self._starts = array("I"), array("q", [0])
        data, offsets = text_bytes(texts)
        words = find_words(data, offsets)
        hashes = span_hashes(data, words.starts, words.ends)
        entry = self._entries.look_up(data, words.starts, words.ends, hashes)
        starts, ids = np.frombuffer(self._starts, dtype=np.int64), np.frombuffer(self._ids, dtype=np.uint32)
        lengths = starts[entry + 1] - starts[entry]
        found = ids[ranges(starts[entry], lengths)]
        del starts, ids  # an array that is still being read cannot grow
        return found, np.diff(np.concatenate([[0], np.cumsum(lengths)])[words.first])


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker process, kept from task to task."""
    return WordEncoder(path)


def with_end_ids(ids: np.ndarray, counts: np.ndarray, end_id: int) -> np.ndarray:
    """The ids with ``end_id`` after each text's own."""
    out = np.full(len(ids) + len(counts), end_id, dtype=np.uint32)
    out[np.arange(len(ids)) + np.repeat(np.arange(len(counts)), counts)] = ids
    return out


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Encode every text and write the corpus to ``folder`` in ascending order of id.

    ``folder`` is a new folder that all executors can write to. A task that runs again
    writes files of new names; only those of the finished attempt enter the manifest.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        token_type = np.dtype("<u2" if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        files, root = arrow_fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        part, stream = uuid.uuid4().hex, None
        all_ids, all_counts = [], []
        for rows, texts in text_blocks(batches):
            if stream is None:
                stream = files.open_output_stream(f"{root}/{part}.tokens")
            ids, counts = encoder.encode(texts)
            stream.write(with_end_ids(ids, counts, end_id).astype(token_type).tobytes())
            all_counts.append(counts + 1)
            all_ids.append(rows.column("id").fill_null(int(NULL_ID)).to_numpy())
        if stream is None:
            return
        stream.close()
        doc_ids, offsets = np.concatenate(all_ids), np.concatenate([[0], *all_counts]).cumsum()
        for suffix, values in (("offsets", offsets.astype("<u8")), ("documents", doc_ids.astype("<i8"))):
            with files.open_output_stream(f"{root}/{part}.{suffix}") as out:
                out.write(values.tobytes())
        yield pa.RecordBatch.from_pydict(
            {
                "part": [part],
                "token_bytes": pa.array([token_type.itemsize], pa.int32()),
                "first_id": [int(doc_ids[0])],
                "n_documents": [len(doc_ids)],
                "n_tokens": [int(offsets[-1])],
            }
        )

    ordered = (
        documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", "text")
    )
    ordered.mapInArrow(write, PART_SCHEMA).write.parquet(f"{folder}/parts")
    parts = documents.sparkSession.read.schema(PART_SCHEMA).parquet(f"{folder}/parts")
    earlier = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    base = F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0).cast("long"))
    parts.withColumn("base", base).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the files: its id, place in the corpus, length and checksum.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the unsigned
    CRC-32 of the document's ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = arrow_fs.FileSystem.from_uri(folder)
        local = isinstance(files, arrow_fs.LocalFileSystem)
        for part in (row for batch in batches for row in batch.to_pylist()):

            def values(suffix: str, kind: str, name: str = part["part"]) -> np.ndarray:
                path = f"{root}/{name}.{suffix}"
                source = pa.memory_map(path) if local else files.open_input_file(path)
                return np.frombuffer(source.read_buffer(), dtype=kind)

            tokens = values("tokens", f"<u{part['token_bytes']}")
            offsets, doc_ids = values("offsets", "<u8").astype(np.int64), values("documents", "<i8")
            for i in range(0, len(doc_ids), 10_000):
                ids, at = doc_ids[i : i + 10_000], offsets[i : i + 10_001]
                sums = [zlib.crc32(tokens[a:b].astype("<u4")) for a, b in zip(at[:-1], at[1:], strict=True)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(ids, mask=ids == NULL_ID),
                        "start": at[:-1] + part["base"],
                        "n_tokens": np.diff(at),
                        "ids_crc32": pa.array(sums, pa.int64()),
                    }
                )

    manifest = spark.read.schema(f"{PART_SCHEMA}, base long").parquet(f"{folder}/manifest")
    return manifest.repartition(max(1, manifest.count())).mapInArrow(read, DOCUMENT_SCHEMA)
