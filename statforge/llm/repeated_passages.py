"""Remove passages that repeat across documents, line by line and sentence by sentence.

Every text is cut into units: lines, and within lines sentences.  Lines and units are
normalised to their lower-case words and hashed.  Over all documents the earliest
occurrence of each hash stays, and all later ones are removed.

Short units repeat by chance.  Those of fewer than eight words therefore count only
together with as many neighbours as make up eight.  Whole lines of that many words go
wherever they repeat; sentences within a line that is otherwise new go only where the
repeated ones in a row hold at least 20 words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statforge.llm.tables import in_short_batches
from statforge.session import read_table

MIN_WORDS = 8
MIN_STRETCH = 20
UNIT = re.compile(r"[^\s][^\n]*?[.!?]+(?=\s)|[^\s][^\n]*")
WORD = re.compile(r"[^\W_]+")
SPACE = re.compile(r"\s*")


def passages(text: str, min_words: int = MIN_WORDS) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, str, bool]]]:
    """Units as (start, end, words), and passages of at least ``min_words`` words as (first unit, last unit, words, whether they are whole lines)."""
    spans = [m.span() for m in UNIT.finditer(text)]
    words = [" ".join(WORD.findall(text[a:b].lower())) for a, b in spans]
    n = [w.count(" ") + 1 if w else 0 for w in words]
    opens = [i == 0 or "\n" in text[spans[i - 1][1] : a] for i, (a, _) in enumerate(spans)] + [True]
    told = [i for i, size in enumerate(n) if size]
    found = {(i, i) for i in told if n[i] >= min_words}
    for at, i in enumerate(told):
        if n[i] >= min_words:
            continue
        for step in (1, -1):
            total, end = n[i], at
            while total < min_words and 0 <= end + step < len(told):
                end += step
                total += n[told[end]]
            if total >= min_words:
                found.add((min(i, told[end]), max(i, told[end])))
    # Units without words, such as rules, go with what stands on both sides of them.
    found.update((i, j) for i, j in zip(told, told[1:]) if j > i + 1 and n[i] + n[j] >= min_words)
    heads = [i for i, first in enumerate(opens) if first]
    found.update((i, j - 1) for i, j in zip(heads, heads[1:]) if sum(n[i:j]) >= min_words)
    return [(a, b, size) for (a, b), size in zip(spans, n)], [(i, j, words[i] if i == j else "|".join(words[i : j + 1]), opens[i] and opens[j + 1]) for i, j in sorted(found)]


def repeated_spans(text: str, late: set[int], min_words: int = MIN_WORDS, min_stretch: int = MIN_STRETCH) -> list[tuple[int, int]]:
    """Start and end of the units to remove; ``late`` has the places of passages that an earlier text holds."""
    units, found = passages(text, min_words)
    repeated, whole, last = set(), set(), {}
    for place, (i, j, told, lines) in enumerate(found):
        if place in late or told in last:
            # What overlaps the first occurrence in the same text belongs to that.
            again = range(i if place in late else max(i, last[told] + 1), j + 1)
            repeated.update(again)
            if lines:
                whole.update(again)
        last.setdefault(told, j)
    if not repeated:
        return []
    stretches = [[]]
    for i in range(len(units)):
        if i in repeated:
            stretches[-1].append(i)
        elif stretches[-1]:
            stretches.append([])
    return [units[i][:2] for s in stretches for long in [sum(units[i][2] for i in s) >= min_stretch] for i in s if long or i in whole]


def without(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    """``text`` without the spans and the white space after each."""
    if not spans:
        return text
    kept, end = [], 0
    for a, b in spans:
        kept.append(text[end:a])
        end = SPACE.match(text, b).end()
    return "".join([*kept, text[end:]])


def remove_repeated_passages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS, min_stretch: int = MIN_STRETCH, into: str = "removed"
) -> DataFrame:
    """Cut repeated passages out of the column ``text`` and list them in ``into``.

    ``into`` holds the start and end of each removed unit in the original text, in
    characters.  The earliest occurrence, by key and then by place, stays.  White
    space that follows a removed unit goes with it.  A null text stays null and an
    empty one empty; rows with a null key and rows that share a key keep what only
    they repeat of each other.  A column that is called as ``into`` is replaced.
    """
    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for k, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                first = {}
                for place, (_, _, told, _) in enumerate(passages(t, min_words)[1]):
                    first.setdefault(told, place)
                first = {blake2b(told.encode(), digest_size=16).digest(): place for told, place in first.items()}
                rows += [(int.from_bytes(d[:8], "little", signed=True), int.from_bytes(d[8:], "little", signed=True), k, place) for d, place in first.items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.int32()))], ["h1", "h2", "key", "place"])

    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        out = []
        for t, late in zip(texts.to_pylist(), places.to_pylist()):
            spans = repeated_spans(t or "", set(late or ()), min_words, min_stretch)
            out.append({"text": without(t, spans), "spans": [{"start": a, "end": b} for a, b in spans]})
        return pa.array(out, pa.struct([("text", pa.string()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))

    found = in_short_batches(docs).where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(F.col(key).cast("bigint"), text).mapInArrow(occurrences, "h1 bigint, h2 bigint, key bigint, place int")
    repeated = found.groupBy("h1", "h2").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("h1", "h2", "first")
    late = found.join(repeated, ["h1", "h2"]).where("key > first").groupBy(F.col("key").alias("__key")).agg(F.collect_set("place").alias("__late"))
    kind = "text string, spans array<struct<start: int, end: int>>"
    done = docs.join(late, F.col(key).cast("bigint") == F.col("__key"), "left").withColumn("__cut", F.arrow_udf(cut, kind)(F.col(text), F.col("__late")))
    columns = [F.col("__cut.text").alias(text) if c == text else docs[c] for c in docs.columns if c != into]
    return done.select(*columns, F.col("__cut.spans").alias(into))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without passages that an earlier one holds: doc_id, n_removed, removed, text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", F.size("removed").alias("n_removed"), "removed", "text")
