"""Byte-level BPE encoding and decoding of a corpus through a table of distinct words.

Byte-pair merges never cross the words that the tokenizer first splits a text
into, and few words make up most of a corpus. So the words of all texts are
counted, each frequent one is encoded once, and the texts take the ids of their
words from that table by position. The table has a fixed number of rows, so it
fits on every executor however large the corpus is. Words beyond it are encoded
where they stand and kept for the next texts of the task.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

#: Rows of the word table, and the longest word in it.
TABLE_WORDS, TABLE_WORD_CHARS = 100_000, 40
#: How a byte-level tokenizer splits a text into words.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_BATCH_CHARS = 1_000_000
_IDS, _DECODED = T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())

Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def tokenizer_file() -> str:
    """The vocabulary that ``TOKENIZER_DIR`` offers for byte-level BPE."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def word_splitter(vocabulary: str) -> Callable[[str], list[str]]:
    """Split a text into the words and special tokens of a vocabulary, given as its JSON text."""
    special = [token["content"] for token in json.loads(vocabulary)["added_tokens"]]
    longest_first = "|".join(map(regex.escape, sorted(special, key=len, reverse=True)))
    words = regex.compile(WORD_PATTERN).findall
    apart = regex.compile(f"({longest_first})") if special else None

    def split(text: str) -> list[str]:
        if not apart or not any(token in text for token in special):
            return words(text)
        return [word for i, part in enumerate(apart.split(text)) for word in ([part] if i % 2 else words(part))]

    return split


def _load(vocabulary: str) -> Tokenizer:
    """The tokenizer, without threads of its own: Spark already runs a task on every core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(vocabulary)


def _packed(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
    """Ids of each word as little-endian unsigned 32-bit integers."""
    encoded = tokenizer.encode_batch_fast(words, add_special_tokens=False)
    return [np.array(e.ids, dtype="<u4").tobytes() for e in encoded]


def _text_batches(column: pa.Array) -> Iterator[list[str | None]]:
    """The texts of a column, about ``_BATCH_CHARS`` at a time."""
    texts, size = [], 0
    for value in column:
        texts.append(value.as_py())
        size += len(texts[-1] or "")
        if size > _BATCH_CHARS:
            yield texts
            texts, size = [], 0
    yield texts
    pa.default_memory_pool().release_unused()


def word_table(docs: DataFrame, vocabulary: str, rows: int = TABLE_WORDS) -> dict[str, bytes]:
    """The most frequent words over all texts with their packed ids."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = word_splitter(vocabulary)
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                found.update(split(text.as_py() or ""))
                if len(found) > TABLE_WORDS:
                    yield counted(found)
                    found.clear()
        yield counted(found)

    def counted(found: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _load(vocabulary)
        for batch in batches:
            ids = _packed(tokenizer, batch.column("word").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(ids, pa.binary())], names=["word", "ids"])

    table = (docs.select("text").mapInArrow(counts, "word string, n long")
             .where(F.length("word") <= TABLE_WORD_CHARS).groupBy("word").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "word").limit(rows).select("word")
             .mapInArrow(encode, "word string, ids binary").toArrow())
    return dict(zip(table.column("word").to_pylist(), table.column("ids").to_pylist(), strict=True))


def _encoder(vocabulary: str, table: Broadcast) -> Step:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, tokenizer, known = word_splitter(vocabulary), _load(vocabulary), dict(table.value)
        for batch in batches:
            start = 0
            for texts in _text_batches(batch.column("text")):
                words = [split(text or "") for text in texts]
                if len(known) > 1.5 * TABLE_WORDS:
                    known = dict(table.value)
                rare = list(set().union(*words).difference(known))
                known.update(zip(rare, _packed(tokenizer, rare), strict=True))
                ids = [b"".join(map(known.__getitem__, text)) for text in words]
                piece = batch.slice(start, len(texts))
                start += len(texts)
                yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(ids, pa.binary())], names=[*batch.schema.names, "ids"])
    return encode


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``ids`` to ``docs``: the token ids of ``text``, packed as little-endian unsigned 32-bit integers.

    The ids equal those of the tokenizer for the whole text, without special
    tokens added; a special token written in a text gets its own id. A null or
    empty text has no ids. Every row is encoded, repeated rows too, and a column
    named ``ids`` is replaced.
    """
    docs = docs.drop("ids")
    table = docs.sparkSession.sparkContext.broadcast(word_table(docs, vocabulary))
    return docs.mapInArrow(_encoder(vocabulary, table), T.StructType([*docs.schema.fields, _IDS]))


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the rest as characters from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def id_pieces(vocabulary: str) -> list[bytes]:
    """The bytes that each id stands for; its length is that of the vocabulary."""
    content = json.loads(vocabulary)
    ids = content["model"]["vocab"] | {token["content"]: token["id"] for token in content["added_tokens"]}
    symbols, pieces = _byte_of_symbol(), [b""] * (max(ids.values()) + 1)
    for piece, number in ids.items():
        whole = all(symbol in symbols for symbol in piece)
        pieces[number] = bytes(symbols[s] for s in piece) if whole else piece.encode()
    return pieces


def _decoder(vocabulary: str) -> Step:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = id_pieces(vocabulary)
        for batch in batches:
            texts = [b"".join(map(pieces.__getitem__, np.frombuffer(ids.as_py() or b"", "<u4").tolist())).decode("utf-8", "replace")
                     for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])
    return decode


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``decoded`` to a frame with packed ``ids``: the text that they stand for.

    Each id is looked up in the table of pieces, and the pieces are joined in
    order. Bytes that are not UTF-8 become replacement characters. No ids, or
    null, give an empty text.
    """
    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(_decoder(vocabulary), T.StructType([*encoded.schema.fields, _DECODED]))


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``decode_ids`` of ``encode_texts`` in one pass, with one Python process for each task instead of two."""
    docs = docs.drop("ids", "decoded")
    table = docs.sparkSession.sparkContext.broadcast(word_table(docs, vocabulary))
    encode, decode = _encoder(vocabulary, table), _decoder(vocabulary)
    return docs.mapInArrow(lambda batches: decode(encode(batches)), T.StructType([*docs.schema.fields, _IDS, _DECODED]))


def _vocabulary(tokenizer: str) -> str:
    with open(tokenizer, encoding="utf-8") as file:
        return file.read()


def tokenized(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with ``ids`` and ``n_tokens`` in place of ``text``; ``exact`` says whether the ids decode to the text."""
    vocabulary = _vocabulary(tokenizer)
    decoded = encode_and_decode(docs, vocabulary)
    return (decoded.withColumn("exact", F.col("decoded") == F.coalesce("text", F.lit("")))
            .withColumn("n_tokens", (F.length("ids") / 4).cast("long")).drop("text", "decoded"))


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token count of each document, and digests of its ids and of the text decoded from them."""
    vocabulary = _vocabulary(tokenizer)
    decoded = encode_and_decode(docs.select("doc_id", "text"), vocabulary)
    return decoded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document."""
    return round_trip(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file())
