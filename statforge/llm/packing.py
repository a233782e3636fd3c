"""Pack token sequences of many lengths into training sequences of one fixed length.

Texts are encoded, ended by one end-of-text id, and cut only where they are longer than a
training sequence.  Which pieces share a sequence depends on their lengths alone, and there
are no more lengths than tokens in a sequence.  So the packing is planned on the number of
pieces of each length, however many texts there are: each planned bin says which lengths it
holds and how often it repeats.  Spark then numbers the pieces within each length and gives
every number its place.

The bins are filled by best-two-fit: a bin takes the longest piece that still fits, again and
again; then its shortest piece gives way to two others if they fill its gap more tightly.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from statforge.llm.byte_bpe import byte_bpe, default_file
from statforge.llm.tables import in_short_batches, stored
from statforge.session import read_table

# Tokens of a training sequence, and the id that ends every text.
SEQUENCE_TOKENS = 2048
END_ID = 0
# Pieces are numbered in chunks of 2^17 rows, so a length that most pieces share is no single task.
CHUNK_BITS = 17
# Length and number of a piece in one 64-bit key.
NUMBER_BITS = 42


def cut_points(tokens: int, size: int) -> list[int]:
    """Where the pieces of a text with so many tokens start: all but the first are full."""
    first = tokens % size or min(tokens, size)
    return [0, *range(first, tokens, size)]


def token_pieces(docs: DataFrame, model: str, text: str = "text", size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per piece of each text: ``piece`` (from 0), ``start``, ``length`` and ``ids``.

    ``model`` is the content of a tokenizer file; ``ids`` holds little-endian unsigned 32-bit
    integers.  Every text is encoded whole and ended by ``end_id``; null and empty texts are
    that id alone.  Texts longer than ``size`` tokens are cut into full pieces after a first one
    that may be shorter.  Other columns are kept on every piece; the text and columns with the
    names of new ones are not.
    """
    added = StructType([StructField("piece", IntegerType()), StructField("start", LongType()), StructField("length", LongType()), StructField("ids", BinaryType())])
    kept = [c for c in docs.columns if c not in {text, *added.names}]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = byte_bpe(model), np.array([end_id], np.uint32)
        for batch in batches:
            row, piece, start, length, ids = [], [], [], [], []
            for i, value in enumerate(batch.column(len(kept))):
                tokens = np.concatenate([encoder.ids(value.as_py() or ""), end])
                starts = cut_points(len(tokens), size)
                for n, (a, b) in enumerate(zip(starts, [*starts[1:], len(tokens)])):
                    row.append(i)
                    piece.append(n)
                    start.append(a)
                    length.append(b - a)
                    ids.append(tokens[a:b].astype("<u4").tobytes())
            others = batch.select(range(len(kept))).take(pa.array(row, pa.int64())).columns if kept else []
            new = [pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays([*others, *new], [*kept, *added.names])

    rows = in_short_batches(docs).select(*kept, text)
    return rows.mapInArrow(cut, StructType([*rows.schema.fields[: len(kept)], *added.fields]))


def plan_bins(counts: Mapping[int, int], size: int) -> list[tuple[list[tuple[int, int]], int]]:
    """Bins of at most ``size`` tokens for so many pieces of each length.

    Returns each kind of bin as ``([(length, pieces), ...], repeats)``, longest pieces first.
    A kind repeats as long as filling one bin after the other would make the same choices.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    if any(not 0 < length <= size for length in left):
        raise ValueError(f"pieces must have 1 to {size} tokens")
    lengths, bins = sorted(left), []
    while lengths:
        held, gap = Counter(), size
        at = len(lengths)
        while (at := bisect_right(lengths, gap, 0, at) - 1) >= 0:
            held[lengths[at]] = n = min(left[lengths[at]], gap // lengths[at])
            gap -= n * lengths[at]
        while gap and (better := tighter_pair(lengths, left, held, gap)):
            shortest = min(held)
            held[shortest] -= 1
            held += Counter(better)  # also drops lengths that are no longer held
            gap += shortest - sum(better)
        repeats = min(left[length] // n for length, n in held.items())
        for length, n in held.items():
            left[length] -= n * repeats
        lengths = [length for length in lengths if left[length]]
        bins.append((sorted(held.items(), reverse=True), repeats))
    return bins


def tighter_pair(lengths: list[int], left: Mapping[int, int], held: Counter, gap: int) -> tuple[int, int] | None:
    """The two unpacked pieces that best fill the gap which a bin has without its shortest piece.

    None if no two of them fill it better than that piece does.  Of equal pairs the one with the longest piece wins.
    """
    shortest = min(held)
    room = shortest + gap
    free = np.array([x for x in lengths[: bisect_right(lengths, room)] if left[x] > held[x]], np.int64)
    if not len(free):
        return None
    partner = np.searchsorted(free, np.minimum(room - free, free), "right") - 1
    single = np.array([left[x] - held[x] < 2 for x in free.tolist()])
    partner = np.where((partner == np.arange(len(free))) & single, partner - 1, partner)
    sums = np.where(partner >= 0, free + free[partner], 0)
    best = len(sums) - 1 - int(np.argmax(sums[::-1]))
    return (int(free[best]), int(free[partner[best]])) if sums[best] > shortest else None


def pack(pieces: DataFrame, length: str = "length", size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: the training sequence of each piece and its place there.

    Sequences hold at most ``size`` tokens without gaps from offset 0.  All columns are kept;
    columns with the two names are replaced.  Repeated rows are packed as often as they occur.
    An empty table gives an empty table; a null length, or one outside 1 to ``size``, is an error.
    """
    rows = stored(pieces.drop("sequence_id", "offset").withColumn("__row", F.monotonically_increasing_id()))
    rows = rows.withColumn("__chunk", F.shiftright("__row", CHUNK_BITS))
    chunks = rows.groupBy(length, "__chunk").agg(F.count("*").alias("__n"))
    totals = {r[0]: r[1] for r in chunks.groupBy(length).agg(F.sum("__n")).toLocalIterator()}
    if None in totals:
        raise ValueError("a piece has no length")

    # Runs of pieces: how many of one length stand in a bin, where, and from which bin on.
    keys, per_bin, sequence, offset, seen, base = [], [], [], [], Counter(), 0
    for held, repeats in plan_bins(totals, size):
        at = 0
        for tokens, n in held:
            keys.append(tokens << NUMBER_BITS | seen[tokens])
            per_bin.append(n)
            sequence.append(base)
            offset.append(at)
            seen[tokens] += n * repeats
            at += n * tokens
        base += repeats
    order = np.argsort(np.array(keys, np.int64), kind="stable")
    runs = rows.sparkSession.sparkContext.broadcast(tuple(np.array(x, np.int64)[order] for x in (keys, per_bin, sequence, offset)))

    def places(tokens: pa.Array, number: pa.Array) -> pa.Array:
        keys, per_bin, sequence, offset = runs.value
        tokens = tokens.to_numpy(zero_copy_only=False).astype(np.int64)
        key = tokens << NUMBER_BITS | number.to_numpy(zero_copy_only=False)
        run = np.searchsorted(keys, key, "right") - 1
        bins, place = np.divmod(key - keys[run], per_bin[run])
        return pa.StructArray.from_arrays([pa.array(sequence[run] + bins), pa.array(offset[run] + place * tokens)], ["sequence_id", "offset"])

    earlier = Window.partitionBy(length).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = chunks.select(length, "__chunk", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    number = F.row_number().over(Window.partitionBy(length, "__chunk").orderBy("__row")) - 1
    numbered = rows.withColumn("__number", number).join(before, [length, "__chunk"])
    placed = numbered.withColumn("__place", F.arrow_udf(places, "sequence_id bigint, offset bigint")(F.col(length), F.col("__before") + F.col("__number")))
    return placed.select(*[c for c in rows.columns if not c.startswith("__")], "__place.*")


def training_sequences(packed: DataFrame, ids: str = "ids") -> DataFrame:
    """The token ids of each sequence in one row, from pieces that ``pack`` has placed."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", F.hex(ids).alias("ids"))))
    joined = F.unhex(F.array_join(F.transform(pieces, lambda p: p["ids"]), ""))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in the training sequences, and a checksum of its ids."""
    pieces = token_pieces(read_table(spark, data_dir, "documents").select("doc_id", "text"), Path(default_file()).read_text(encoding="utf-8"))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
