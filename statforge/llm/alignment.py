"""Line up the tokens that two tokenizers make of the same texts.

Both tokenizers cut a text's bytes into pieces.  Wherever a piece of each ends at the same
byte, everything before it is settled, so these common ends cut both rows of ids into small
groups that cover the same bytes.  Within a group, tokens whose bytes overlap are linked.
Over a whole corpus the links tell which token of one vocabulary stands for which of the other.

No token of either tokenizer reaches across a lone blank, so texts are lined up word by word, and
a Python worker remembers the words that it has met.  Links are counted once per text and pair of ids before they leave a task.  The most frequent
pairs have a table of fixed length that goes to every task; the others meet the full table in
a join.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from statforge.llm.byte_bpe import byte_bpe, default_file
from statforge.llm.tables import in_short_batches, stored
from statforge.session import read_table

# Pairs of ids whose counts go to every task: the most frequent ones.
FREQUENT_PAIRS = 500_000
# Words that a Python worker remembers between batches of texts, the longest one worth it, and how many are encoded at once.
KNOWN_WORDS, LONGEST_WORD, WORDS_AT_ONCE = 300_000, 40, 1000
# A blank that starts a new word: no blank stands before it and no white space after it.
LONE_BLANK, OTHER_BLANK = re.compile(r"(?<! ) (?=\S)"), re.compile(r" \s")
PAIRS = ArrayType(StructType([StructField("a", IntegerType()), StructField("b", IntegerType()), StructField("n", IntegerType())]))
ALIGNED = StructType([StructField(c, LongType()) for c in ("n_a", "n_b", "n_groups", "n_links")] + [StructField("groups", StringType()), StructField("links", PAIRS)])


def default_piece_file() -> str:
    """The 32k piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceModel:
    """A sentencepiece model from its file's content, with the bytes behind each id."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        ids = range(self.processor.get_piece_size())
        self.bytes_of = [
            bytes([int(piece[3:5], 16)]) if self.processor.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in zip(ids, self.processor.id_to_piece(list(ids)))
        ]


@lru_cache(maxsize=2)
def piece_model(model: bytes) -> PieceModel:
    """The model of a file's content, built once per Python worker."""
    return PieceModel(model)


def token_links(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, names: list[str]) -> tuple[list[int], list[str], list[int], np.ndarray]:
    """The groups of two token rows over the same bytes, and their links, each with the bytes where it ends.

    ``ends_a`` and ``ends_b`` say where the tokens end, ``names`` how ids are written.  A group is written as the ids of both
    rows, ``a1,a2|b1``.  A link is one number, ``a << 32 | b``, for every two tokens whose bytes overlap.
    """
    at_a, at_b = dict(zip(ends_a.tolist(), range(1, len(a) + 1))), dict(zip(ends_b.tolist(), range(1, len(b) + 1)))
    common = sorted(at_a.keys() & at_b.keys())
    cuts_a, cuts_b = [0, *map(at_a.__getitem__, common)], [0, *map(at_b.__getitem__, common)]
    names_a, names_b = (list(map(names.__getitem__, ids.tolist())) for ids in (a, b))
    groups = [
        f"{names_a[i]}|{names_b[j]}" if k - i == 1 == m - j else f"{','.join(names_a[i:k])}|{','.join(names_b[j:m])}"
        for i, k, j, m in zip(cuts_a, cuts_a[1:], cuts_b, cuts_b[1:])
    ]
    # Between two neighbouring ends of either row lies the overlap of exactly one pair of tokens.
    ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
    ends = ends[np.diff(ends, prepend=0) > 0]
    links = a[np.searchsorted(ends_a, ends)].astype(np.int64) << 32 | b[np.searchsorted(ends_b, ends)]
    return common, groups, ends.tolist(), links


class Aligner:
    """Lines up the tokens of texts, from the contents of both tokenizers' files."""

    def __init__(self, byte_model: str, piece_model_file: bytes):
        self.first, self.second = byte_bpe(byte_model, special=False), piece_model(piece_model_file)
        self.size_a, self.size_b = (np.array([*map(len, model.bytes_of)]) for model in (self.first, self.second))
        self.names = [*map(str, range(max(len(self.size_a), len(self.size_b))))]
        self.cut = not any(re.search(b"[^ ] ", piece) for piece in self.second.bytes_of)
        # Of a blank and the word after it: numbers of tokens and groups, the groups, the links.  None if a tokenizer changes it.
        self.known: dict[str, tuple | None] = {}

    def learn(self, words: list[str]) -> None:
        """Line up words that are not known yet; all are encoded at once where lone blanks can part them."""
        text = " " + " ".join(words)
        a, b = self.first.ids(text), np.array(self.second.processor.encode(text[1:], num_threads=1), np.int64)
        whole = text.encode()
        if any(b"".join(map(model.bytes_of.__getitem__, ids.tolist())) != whole for model, ids in ((self.first, a), (self.second, b))):
            if len(words) == 1:
                self.known[words[0]] = None
            else:
                for half in (words[: len(words) // 2], words[len(words) // 2 :]):
                    self.learn(half)
            return
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        group_ends, groups, link_ends, links = token_links(a, b, ends_a, ends_b, self.names)
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        upto = np.stack([np.searchsorted(x, ends, "right") for x in (ends_a, ends_b, group_ends, link_ends)], axis=1)
        sizes = np.diff(upto, axis=0, prepend=0)[:, :3].tolist()
        links, g, k = links.tobytes(), 0, 0
        for word, size, (h, m) in zip(words, sizes, upto[:, 2:].tolist()):
            self.known[word] = *size, ";".join(groups[g:h]), links[8 * k : 8 * m]
            g, k = h, m

    def texts(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int, str, np.ndarray]]:
        """The same for whole texts; zeros and nothing if a text is empty or changed by a tokenizer."""
        parts = []
        for text in texts:
            if self.cut and not OTHER_BLANK.search(f" {text} "):  # every blank starts a word
                parts.append(text.split(" "))
                continue
            start, *others = LONE_BLANK.split(" " + text) if self.cut else ["", text]
            parts.append([start[1:], *others] if start else others)
        words = dict.fromkeys(chain.from_iterable(parts))
        new = [word for word in words if word not in self.known]
        plain = [word for word in new if self.cut and word and not word[0].isspace() and word[-1] != " "]
        for at in range(0, len(plain), WORDS_AT_ONCE):
            self.learn(plain[at : at + WORDS_AT_ONCE])
        for word in new:
            if word not in self.known:
                self.learn([word])
        for text, part in zip(texts, parts):
            found = [*map(self.known.__getitem__, part)]
            if not text or None in found:
                yield 0, 0, 0, "", np.empty(0, np.int64)
            else:
                n_a, n_b, n_groups, groups, links = zip(*found)
                yield sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), np.frombuffer(b"".join(links), np.int64)
        for word in new:
            if len(word) > LONGEST_WORD:
                del self.known[word]
        if len(self.known) > KNOWN_WORDS:  # keep those in use
            self.known = {word: self.known[word] for word in words if word in self.known}


@lru_cache(maxsize=2)
def worker_aligner(byte_model: str, piece_model_file: bytes) -> Aligner:
    """The aligner of both files, kept by a Python worker with the words that it has learned."""
    return Aligner(byte_model, piece_model_file)


def align(docs: DataFrame, byte_model: str, piece_model_file: bytes, text: str = "text") -> DataFrame:
    """Add the groups and links between the tokens of both tokenizers for each text.

    ``byte_model`` and ``piece_model_file`` are the contents of a byte-level BPE file and of a
    sentencepiece model.  The first reads the text after one added blank, which the second adds
    by itself; strings of special tokens are plain text to both.  New columns: the numbers
    ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``groups``, such as ``5,6|7;8|9``; and
    ``links``, the number of links for every pair of ids.  Null and empty texts, and texts that a
    tokenizer changes, have no tokens.  Other columns are kept, but for the text and those named
    like new ones.
    """
    kept = [c for c in docs.columns if c not in {text, *ALIGNED.names}]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = worker_aligner(byte_model, piece_model_file)
        for batch in batches:
            counts, named, keys, times, ends = [], [], [], [], [0]
            for *numbers, groups, links in aligner.texts([t or "" for t in batch.column(len(kept)).to_pylist()]):
                pairs, n = np.unique(links, return_counts=True)
                counts.append((*numbers, len(links)))
                named.append(groups)
                keys.append(pairs)
                times.append(n)
                ends.append(ends[-1] + len(pairs))
            keys, times = np.concatenate([np.empty(0, np.int64), *keys]), np.concatenate([np.empty(0, np.int64), *times])
            columns = [pa.array(x.astype(np.int32)) for x in (keys >> 32, keys & 0xFFFFFFFF, times)]
            links = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["a", "b", "n"]))
            numbers = [pa.array(x, pa.int64()) for x in np.array(counts, np.int64).reshape(-1, 4).T]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *numbers, pa.array(named, pa.string()), links], [*kept, *ALIGNED.names])

    rows = in_short_batches(docs).select(*kept, text)
    return rows.mapInArrow(aligned, StructType([*rows.schema.fields[: len(kept)], *ALIGNED.fields]))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked over all texts: ``a``, ``b``, ``n``."""
    return aligned.select(F.inline("links")).groupBy("a", "b").agg(F.sum("n").alias("n"))


def score_links(aligned: DataFrame, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Replace ``links`` by what the whole table says about them: ``n_best`` and ``count_sum``.

    A pair's count is its number of links in the table.  ``n_best`` is how many links of the text
    have the highest count of any pair with their second id, ties included; ``count_sum`` adds up
    the counts of all its links.  Texts without links have 0.  Other columns are kept.
    """
    spark = aligned.sparkSession
    rows = stored(aligned.withColumn("__row", F.monotonically_increasing_id()))
    table = stored(pair_counts(rows))
    highest = table.groupBy("b").agg(F.max("n").alias("highest"))  # one row per id of the second vocabulary
    top = table.orderBy(F.desc("n"), "a", "b").limit(frequent_pairs).toArrow()
    best = highest.toArrow()

    key = top.column("a").to_numpy().astype(np.int64) << 32 | top.column("b").to_numpy()
    order, most = np.argsort(key), np.zeros(max(best.column("b").to_pylist(), default=0) + 1, np.int64)
    most[best.column("b").to_numpy()] = best.column("highest").to_numpy()
    known = spark.sparkContext.broadcast((key[order], top.column("n").to_numpy()[order], most))

    def score(links: pa.Array) -> pa.Array:
        keys, counts, most = known.value
        a, b, n = (x.to_numpy().astype(np.int64) for x in links.flatten().flatten())
        key = a << 32 | b
        at = np.minimum(np.searchsorted(keys, key), max(len(keys) - 1, 0))
        found = keys[at] == key if len(keys) else np.zeros(len(key), bool)
        count = np.where(found, counts[at], 0) if len(keys) else np.zeros(len(key), np.int64)
        row = np.repeat(np.arange(len(links)), links.value_lengths().to_numpy())

        def per_row(values: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(values)])
            ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(links)))])
            return total[ends[1:]] - total[ends[:-1]]

        rest = pa.StructArray.from_arrays([pa.array(x[~found].astype(np.int32)) for x in (a, b, n)], ["a", "b", "n"])
        ends = np.concatenate([[0], np.cumsum(per_row(~found))]).astype(np.int32)
        columns = [pa.array(per_row(n * (count == most[b]) * found)), pa.array(per_row(n * count)), pa.ListArray.from_arrays(pa.array(ends), rest)]
        return pa.StructArray.from_arrays(columns, ["n_best", "count_sum", "rest"])

    known_type = StructType([StructField("n_best", LongType()), StructField("count_sum", LongType()), StructField("rest", PAIRS)])
    scored = stored(rows.withColumn("__known", F.arrow_udf(score, known_type)("links")).drop("links", "n_best", "count_sum"))
    rare = scored.select("__row", F.inline("__known.rest")).withColumnRenamed("n", "times")
    rare = rare.join(table.join(F.broadcast(highest), "b"), ["a", "b"]).groupBy("__row").agg(
        F.sum(F.when(F.col("n") == F.col("highest"), F.col("times")).otherwise(0)).alias("__n_best"), F.sum(F.col("n") * F.col("times")).alias("__count_sum")
    )
    both = scored.join(rare, "__row", "left")
    sums = [(F.col(f"__known.{c}") + F.coalesce(f"__{c}", F.lit(0))).alias(c) for c in ("n_best", "count_sum")]
    return both.select(*[c for c in scored.columns if not c.startswith("__")], *sums)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and a digest of the token groups of every document, and how typical its links are of the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    aligned = align(docs, Path(default_file()).read_text(encoding="utf-8"), Path(default_piece_file()).read_bytes())
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256))
    named = aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest.alias("groups_sha256"), "links")
    return score_links(named).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
