"""Encode texts with a byte-level BPE tokenizer through a table of distinct words, and decode them.

BPE never merges across words, so a text's ids are those of its words in a row.
Words that are frequent in a sample of the texts are encoded first; their table has a
fixed length and goes to every task.  A pass over the texts then puts ids in place of
these words and a numbered gap in place of any other.  The words behind the gaps meet by a
hash of the word, so that each distinct one is encoded once, and their ids return to the
gaps.  Texts travel in blocks of a few hundred: a block sends each of its words once.
The texts are read twice, once for the words and once for the gaps, instead of being stored.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from statforge.llm.byte_bpe import PATTERN, byte_bpe, default_file
from statforge.llm.tables import in_short_batches
from statforge.session import read_table

# Length of the table that goes to every task, and about how many texts it is drawn from.  They change the speed, not the ids.
FREQUENT_WORDS, SAMPLED_TEXTS = 200_000, 10_000
# Words whose ids a task remembers.
KNOWN_WORDS = 500_000
# A gap is written as this number plus its place among the gaps of the block; ids are smaller.
GAP = 1 << 31
# Blanks that start a word, and blanks that may not.
WORD_BLANK, OTHER_BLANK = re.compile(r" (?=\S)"), re.compile(r" (?:\s|$)")
WORDS = regex.compile(PATTERN)
# Up to this letter all versions of Unicode agree on what is a letter, so that words can be cut as the tokenizer does.
LAST_SETTLED = "\u024f"


def parts_between_blanks(text: str) -> list[str]:
    """Cut a text before every blank that starts a word; the tokenizer cuts there too."""
    first, *others = WORD_BLANK.split(text) if OTHER_BLANK.search(text) else text.split(" ")
    return [first, *[" " + part for part in others]] if first else [" " + part for part in others]


def words_of(part: str) -> list[str]:
    """Cut such a part into words where it is sure how the tokenizer cuts it."""
    if part[1:].isalpha():  # most parts are one word
        return [part]
    return WORDS.findall(part) if part and max(part) <= LAST_SETTLED else [part]


def frequent_ids(docs: DataFrame, text: str, model: str, n_words: int) -> dict[str, bytes]:
    """Ids of frequent words and of frequent parts between blanks, from a sample of the texts."""
    n_texts = docs.count()
    sample = docs.select(F.col(text).alias("text")).sample(min(1.0, SAMPLED_TEXTS / max(n_texts, 1)), 11)
    counts = sample.select(F.explode(F.split("text", " ")).alias("word")).groupBy("word").count()
    top = counts.orderBy(F.desc("count"), "word").limit(n_words).select("word").toArrow().column(0).to_pylist()
    ids_of = byte_bpe(model).ids
    parts = {" " + part for part in top if part and not part[0].isspace()}
    return {word: ids_of(word).tobytes() for word in parts.union(*map(words_of, parts))}


def encode(docs: DataFrame, model: str, text: str = "text", into: str = "ids", frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """Replace the column ``text`` by its token ids in ``into``: little-endian 32-bit integers in a row.

    ``model`` is the content of a tokenizer file.  A special token's string in a text
    becomes its id, no special tokens are added, and texts are encoded whole.  Null and
    empty texts give no ids.  Equal rows get equal ids; an empty table gives an empty
    table.  A column that is called as ``into`` is replaced.

    ``docs`` is read twice and must give its rows in the same order, as a stored table
    does.  If it does not, the job ends with an error.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c not in {text, into}]
    special = sorted((t.content for t in byte_bpe(model).exact.get_added_tokens_decoder().values()), key=len, reverse=True)
    apart = re.compile("(" + "|".join(map(re.escape, special)) + ")")
    frequent = spark.sparkContext.broadcast(frequent_ids(docs, text, model, frequent_words))
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def parts(t: str) -> list[str]:
        if not any(s in t for s in special):
            return parts_between_blanks(t)
        return [*chain.from_iterable([p] if p in special else parts_between_blanks(p) for p in apart.split(t) if p)]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, pa.RecordBatch, np.ndarray, list[int], dict[int, list[str]]]]:
        """Number and checksum of each block, its rows, their ids and gaps in a row, where each text ends, and the words of the gaps by bucket."""
        known, task = frequent.value, TaskContext.get().partitionId()
        for number, batch in enumerate(batches):
            gaps: dict[str, int] = {}
            local: dict[str, bytes] = {}

            def found(part: str) -> bytes:
                ids = known.get(part) or local.get(part)
                if ids is None:
                    words = [part] if part in special else words_of(part)
                    ids = local[part] = b"".join([known.get(w) or (GAP + gaps.setdefault(w, len(gaps))).to_bytes(4, "little") for w in words])
                return ids

            rows = [b"".join(map(found, parts(t))) if t else b"" for t in batch.column(len(kept)).to_pylist()]
            # Gaps are numbered by bucket and word: the order in which their ids return.
            words: dict[int, list[str]] = {}
            for word in gaps:
                words.setdefault(crc32(word.encode()) % n_buckets, []).append(word)
            words = {bucket: sorted(words[bucket]) for bucket in sorted(words)}
            ordered = [*chain.from_iterable(words.values())]
            place = np.empty(len(gaps), "<u4")
            place[[gaps[word] for word in ordered]] = np.arange(len(gaps))
            ids = np.frombuffer(bytearray().join(rows), "<u4")
            ids[ids >= GAP] = GAP + place[ids[ids >= GAP] - GAP]
            check = blake2b("\0".join(ordered).encode(), digest_size=8).digest()
            yield task << 32 | number, int.from_bytes(check, "little", signed=True), batch, ids, [len(row) // 4 for row in rows], words

    def words_in_gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=9)
        for block, check, _, _, _, words in blocks(batches):
            packed = [press.compress(json.dumps(w, ensure_ascii=False).encode()) for w in words.values()]
            columns = [pa.array([block] * len(words), pa.int64()), pa.array([check] * len(words), pa.int64()), pa.array([*words], pa.int32()), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["__block", "__check", "bucket", "words"])

    def with_gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All rows of a block, the first with the ids and gaps of the whole block, which packs them best."""
        press = zstandard.ZstdCompressor(level=9)
        for block, check, batch, ids, sizes, _ in blocks(batches):
            n = batch.num_rows
            columns = [
                pa.array([block] * n, pa.int64()), pa.array([check] * n, pa.int64()), pa.array(range(n), pa.int32()), pa.array(sizes, pa.int64()),
                pa.array(([press.compress(_halves(ids))] + [None] * n)[:n], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *columns], [*kept, "__block", "__check", "__row", "__size", "__ids"])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The ids of the words in each row; all rows of a bucket, and so all places of a word, come to one task."""
        ids_of, known, press, unpack = byte_bpe(model).ids, {}, zstandard.ZstdCompressor(level=9), zstandard.ZstdDecompressor()
        for batch in batches:
            out = []
            for packed in batch.column("words"):
                words = json.loads(unpack.decompress(packed.as_py()))
                if len(known) > KNOWN_WORDS:
                    known.clear()
                for word in words:
                    if word not in known:
                        known[word] = ids_of(word).tobytes()
                row = [known[word] for word in words]
                sizes = np.array([len(i) // 4 for i in row], "<u4")
                out.append({"sizes": press.compress(_halves(sizes)), "ids": press.compress(_halves(np.frombuffer(b"".join(row), "<u4")))})
            found = pa.array(out, pa.struct([("sizes", pa.binary()), ("ids", pa.binary())]))
            yield pa.RecordBatch.from_arrays([*batch.select(["__block", "__check", "bucket"]).columns, *found.flatten()], ["__block", "__check", "bucket", "sizes", "ids"])

    def filled(texts: pa.Table, words: pa.Table) -> pa.Table:
        """The texts of one block with ids in their gaps."""
        unpack = zstandard.ZstdDecompressor()

        def numbers(column: pa.ChunkedArray) -> np.ndarray:
            return np.concatenate([np.empty(0, "<u4"), *[_numbers(unpack.decompress(x)) for x in column.to_pylist() if x is not None]])

        texts, words = texts.sort_by("__row"), words.sort_by("bucket")
        row, sizes, ids = numbers(texts.column("__ids")), numbers(words.column("sizes")).astype(np.int64), numbers(words.column("ids"))
        at = np.flatnonzero(row >= GAP)
        gap = (row[at] - GAP).astype(np.int64)
        if len(sizes) != gap.max(initial=-1) + 1:
            raise RuntimeError("the documents came in another order when they were read again; store them as a table before they are encoded")
        n = np.ones(len(row), np.int64)
        n[at] = sizes[gap]
        ends = np.concatenate([[0], np.cumsum(n)])
        whole = np.repeat(row, n)
        inside = np.arange(n[at].sum()) - np.repeat(np.cumsum(n[at]) - n[at], n[at])
        whole[np.repeat(ends[at], n[at]) + inside] = ids[np.repeat((np.cumsum(sizes) - sizes)[gap], n[at]) + inside]
        cuts = ends[np.concatenate([[0], np.cumsum(texts.column("__size").to_numpy())]).astype(np.int64)].tolist()
        out = [whole[i:j].tobytes() for i, j in zip(cuts, cuts[1:])]
        return pa.table([*[texts.column(c) for c in kept], pa.array(out, pa.binary())], [*kept, into])

    rows, key = in_short_batches(docs).select(*kept, text), ["__block", "__check"]
    fields = rows.schema.fields[: len(kept)]
    sent = rows.mapInArrow(words_in_gaps, "__block bigint, __check bigint, bucket int, words binary").repartitionById(n_buckets, F.col("bucket"))
    back = sent.mapInArrow(encoded, "__block bigint, __check bigint, bucket int, sizes binary, ids binary")
    own = StructType.fromDDL("__block bigint, __check bigint, __row int, __size bigint, __ids binary").fields
    texts = rows.mapInArrow(with_gaps, StructType([*fields, *own]))
    return texts.groupBy(key).cogroup(back.groupBy(key)).applyInArrow(filled, StructType([*fields, StructField(into, BinaryType())]))


def _halves(numbers: np.ndarray) -> bytes:
    """32-bit numbers as all their lower halves, then all upper ones, which packs them best."""
    return numbers.view("<u2").reshape(-1, 2).T.tobytes()


def _numbers(halves: bytes) -> np.ndarray:
    """The numbers that ``_halves`` took apart."""
    return np.frombuffer(halves, "<u2").reshape(2, -1).T.copy().view("<u4").ravel()


def decode(rows: DataFrame, model: str, ids: str = "ids", into: str = "text") -> DataFrame:
    """Add the text behind token ids, special tokens included, in the column ``into``.

    Ids are looked up in the vocabulary's id-to-piece table, whose length the
    tokenizer fixes.  Null ids give a null text; bytes that are no UTF-8 become U+FFFD.
    """
    table = rows.sparkSession.sparkContext.broadcast(byte_bpe(model).bytes_of)

    def texts(column: pa.Array) -> pa.Array:
        piece = table.value.__getitem__
        return pa.array([None if b is None else b"".join(map(piece, memoryview(b).cast("I"))).decode("utf-8", "replace") for b in (x.as_py() for x in column)], pa.string())

    return in_short_batches(rows).withColumn(into, F.arrow_udf(texts, "string")(F.col(ids)))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    model = Path(default_file()).read_text(encoding="utf-8")
    rows = decode(encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), model), model)
    return rows.select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256")
    )
