"""Pack token sequences of many documents into training sequences of one fixed length.

Documents are tokenised, closed with an end id and cut only where they are
longer than a sequence. The pieces are then placed by online best fit: each
goes into the open sequence whose free space it fills best. Only a fixed number
of sequences is open at once, so memory does not grow with the data; when one
more is needed, the fullest is closed.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from crease.llm.arrays import map_texts

CAPACITY = 2048
OPEN_SEQUENCES = 8192
END_ID = 0
# Bounds the memory of a worker's cache of word tokens (about 200 bytes a word). An executor may have more
# workers than cores, as Spark keeps those of earlier stages and uses them in turn.
CACHED_WORDS = 600_000
# Words that stay when the cache is full: the first to be met, among which are the most frequent.
KEPT_WORDS = 400_000
LONGEST_CACHED = 64
PUNCTUATION = ".,;:!?*$%&#"
# The first code point after the Latin letters that are in use.
LATIN_END = 0x250


class WordIds(dict):
    """The token ids of words, as little-endian unsigned 32-bit numbers; a word is tokenised when first asked for."""

    def __init__(self, tokenizer, words: Iterable[tuple[str, bytes]] = ()):
        super().__init__(words)
        self.tokenizer, self.model = tokenizer, tokenizer.model
        # What the model gets to see of each Latin letter. Runs of letters reach it whole, so words of such
        # letters need no normalising and splitting, which take longer than the model does.
        self.letters = {}
        if tokenizer.normalizer and tokenizer.pre_tokenizer:
            for letter in filter(str.isalpha, map(chr, range(LATIN_END))):
                normal = tokenizer.normalizer.normalize_str(letter)
                if normal.isalpha():
                    self.letters[letter] = "".join(p for p, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normal))
        self.seen_as = str.maketrans(self.letters)

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(PUNCTUATION)
        if not word:
            ids = b""
        elif self.letters.keys() >= set(word):
            ids = array("I", [t.id for t in self.model.tokenize(word.translate(self.seen_as))]).tobytes()
        # Letters and the punctuation after them are split apart anyway. But a
        # capital dotted I ends in a combining dot in lower case, which joins them.
        elif stem is not word and stem.isalpha() and stem.lower().isalpha():
            ids = self[stem] + self[word[len(stem):]]
        else:
            ids = array("I", self.tokenizer.encode_batch_fast([word], add_special_tokens=False)[0].ids).tobytes()
        if len(word) <= LONGEST_CACHED:
            self[word] = ids
        return ids


class WordTokenizer:
    """Token ids of texts, keeping the ids of words seen before.

    For tokenizers that split texts at white space before anything else and
    keep runs of letters together, such as BPE with word ends: the ids of a text
    are then those of its words in turn, and most words of a corpus are repeats.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.known = WordIds(self.tokenizer)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        if len(self.known) > CACHED_WORDS:
            self.known = WordIds(self.tokenizer, islice(self.known.items(), KEPT_WORDS))
        ids = self.known.__getitem__
        return [b"".join(map(ids, t.replace("\n", " ").split(" "))) for t in texts]


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this process: a task finds the words that earlier tasks of the same worker learned."""
    return WordTokenizer(definition)


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = CAPACITY,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenise documents and cut those longer than ``capacity``.

    One row per piece: the document's id, ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit numbers) and, unless ``keep_ids`` is false,
    the ``ids``. A null text counts as empty; an empty text still has its end id.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    fields = [
        StructField("piece", IntegerType()), StructField("start", LongType()),
        StructField("length", LongType()), StructField("ids_crc32", LongType()),
    ]
    if keep_ids:
        fields.append(StructField("ids", ArrayType(IntegerType())))
    end = np.array([END_ID], "<u4").tobytes()

    def start():
        tokenizer = word_tokenizer(definition.value)
        step = 4 * capacity

        def cut(columns):
            rows, pieces, starts, lengths, sums, ids = [], [], [], [], [], []
            for row, encoded in enumerate(tokenizer.encode([t or "" for t in columns[0]])):
                encoded += end
                for piece, at in enumerate(range(0, len(encoded), step)):
                    part = encoded[at:at + step]
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(at // 4)
                    lengths.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
                    ids.append(part)
            made = [pieces, starts, lengths, sums]
            if keep_ids:
                offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]).astype(np.int32)
                values = np.frombuffer(b"".join(ids), "<i4")
                made.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32())))
            return rows, made

        return cut

    return map_texts(docs, [id_col, text_col], fields, start)


class OpenSequences:
    """Open sequences by free space; bit ``f`` of ``spaces`` says that one with ``f`` free ids exists."""

    def __init__(self, capacity: int, most: int, first_id: int):
        self.capacity, self.most, self.next_id = capacity, most, first_id
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.spaces, self.count = 0, 0

    def _take(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset in it for a piece of ``length`` ids."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.count == self.most:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            space, sequence = self.capacity, self.next_id
            self.next_id += 1
        left = space - length
        if left:
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.count += 1
        return sequence, self.capacity - space


def pack(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    open_sequences: int = OPEN_SEQUENCES,
    id_col: str = "doc_id",
    length_col: str = "length",
) -> DataFrame:
    """Place pieces of at most ``capacity`` ids; adds ``sequence_id`` and ``offset``.

    Pieces are dealt to tasks by a hash, so any long run of documents of one
    length is mixed with others. A task places the pieces of an Arrow batch from
    the longest to the shortest, so short ones are left to fill the gaps. The
    order is fixed, so a task that is run again packs alike. Input columns named
    ``sequence_id`` or ``offset`` are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset", "_order")
    fields = [StructField("sequence_id", LongType()), StructField("offset", LongType())]
    schema = StructType([*pieces.schema.fields, *fields])
    at = pieces.columns.index(length_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        open_now = OpenSequences(capacity, open_sequences, TaskContext.get().partitionId() << 40)
        for batch in batches:
            lengths = batch.column(at).to_numpy(zero_copy_only=False)
            new = np.empty((2, len(lengths)), np.int64)
            for row in np.argsort(-lengths, kind="stable").tolist():
                new[:, row] = open_now.place(int(lengths[row]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, new)], names=schema.fieldNames())

    order = F.xxhash64(F.col(id_col), *[F.col(c) for c in ("piece", "ids_crc32") if c in pieces.columns])
    return (
        pieces.withColumn("_order", order)
        .repartition("_order")
        .sortWithinPartitions("_order", id_col)
        .mapInArrow(run, schema)
    )


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of 2048 tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack(token_pieces(docs, tokenizer_path(), keep_ids=False))
