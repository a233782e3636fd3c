"""Packing, token alignment and vector codes against brute-force versions on small rows."""

import random
from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from statforge.llm import alignment, byte_bpe, packing, vector_codes

# Made-up texts: empty, blank, long, repeated, several scripts, special strings and a letter without a word.
TEXTS = [
    None, "", " ", "a", "The cat sat on the mat.", "The cat sat on the mat.", "x<|endoftext|>y <s> </s>", "  two  blanks\n\n\tand tabs ",
    "naïve café – 東京タワー 🙂🙂 ͸", "don't we'll 12345 3.14", "word " * 3000, "▁ is a blank to the other model", "ﬁne ½ ²", "\x00 null", "a" * 5000,
]


@pytest.fixture(scope="module")
def byte_file():
    return Path(byte_bpe.default_file()).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i else None, t, "kept", i) for i, t in enumerate(TEXTS)] + [(5, TEXTS[5], "kept", 5)]
    return spark.createDataFrame(rows, "doc_id int, text string, n_a string, length int")


def library_ids(byte_file, text, special=True):
    tokenizer = Tokenizer.from_str(byte_file)
    tokenizer.encode_special_tokens = not special
    return tokenizer.encode(text, add_special_tokens=False).ids


def one_bin_after_the_other(lengths, size):
    """Best-two-fit on a plain list of lengths."""
    left, bins = sorted(lengths), []
    while left:
        held, gap = [], size
        while fits := [x for x in left if x <= gap]:
            held.append(max(fits))
            left.remove(max(fits))
            gap -= held[-1]
        while gap:
            pairs = [(a + b, a, b) for i, a in enumerate(left) for b in left[:i] if min(held) < a + b <= gap + min(held)]
            if not pairs:
                break
            both, a, b = max(pairs)
            gap += min(held) - both
            left.append(min(held))
            held.remove(min(held))
            held += [a, b]
            left.remove(a)
            left.remove(b)
            left.sort()
        bins.append(sorted(held, reverse=True))
    return bins


def test_encoder_equals_the_tokenizer_file(byte_file):
    for special in (True, False):
        encoder = byte_bpe.ByteBpe(byte_file, special)
        for text in [*filter(None, TEXTS), "\n" * 1_500_000]:
            assert encoder.ids(text).tolist() == library_ids(byte_file, text, special)


@pytest.mark.parametrize("seed", range(12))
def test_planned_bins_equal_bins_filled_one_by_one(seed):
    draw = random.Random(seed)
    size = draw.choice([7, 20, 50])
    lengths = [draw.randint(1, draw.choice([size, size // 2, 3])) for _ in range(draw.choice([1, 30, 90]))]
    planned = [[x for x, n in held for _ in range(n)] for held, repeats in packing.plan_bins(Counter(lengths), size) for _ in range(repeats)]
    assert planned == one_bin_after_the_other(lengths, size)


def test_plan_rejects_lengths_that_do_not_fit():
    with pytest.raises(ValueError):
        packing.plan_bins({9: 1}, 8)


def test_packed_sequences_hold_every_text_once(docs, byte_file):
    size = 64
    pieces = packing.token_pieces(docs, byte_file, size=size)
    packed = packing.pack(pieces, size=size).toPandas()
    assert "n_a" in packed and set(packed["n_a"]) == {"kept"}
    texts = Counter()
    for key, rows in packed.sort_values("start").groupby("doc_id", dropna=False):
        copies = 2 if key == 5 else 1
        starts = rows["start"].drop_duplicates().tolist()
        assert (rows["length"][rows["piece"] > 0] == size).all() and len(rows) == copies * len(starts)
        texts[b"".join(rows.drop_duplicates("start")["ids"])] += copies
    assert texts == Counter(np.array([*library_ids(byte_file, t or ""), 0], "<u4").tobytes() for t in [*TEXTS, TEXTS[5]])
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        ends = (rows["offset"] + rows["length"]).tolist()
        assert rows["offset"].tolist() == [0, *ends[:-1]] and ends[-1] <= size
    assert packed["sequence_id"].nunique() == -(-packed["length"].sum() // size)
    whole = packing.training_sequences(packing.pack(pieces, size=size)).toPandas()
    assert sum(map(len, whole["ids"])) == 4 * packed["length"].sum() and max(map(len, whole["ids"])) <= 4 * size


def test_packing_of_no_texts(docs, byte_file):
    assert packing.pack(packing.token_pieces(docs.limit(0), byte_file)).count() == 0


def spans(parts):
    ends = np.cumsum([len(p) for p in parts]).tolist()
    return list(zip([0, *ends[:-1]], ends))


def brute_alignment(byte_file, text):
    """Groups and links by comparing the byte ranges of all pairs of tokens."""
    whole = (" " + (text or "")).encode()
    tokenizer, model = Tokenizer.from_str(byte_file), SentencePieceProcessor(model_file=alignment.default_piece_file())
    bytes_of = byte_bpe.token_bytes(tokenizer)
    a, b = library_ids(byte_file, " " + (text or ""), special=False), model.encode(text or "")
    parts_a = [bytes_of[i] for i in a]
    parts_b = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, model.id_to_piece(b))]
    if not text or b"".join(parts_a) != whole or b"".join(parts_b) != whole:
        return 0, 0, "", []
    at_a, at_b = spans(parts_a), spans(parts_b)
    links = [(x, y) for x, (s, e) in zip(a, at_a) for y, (t, f) in zip(b, at_b) if s < f and t < e]
    groups, before = [], 0
    for end in sorted({e for _, e in at_a} & {f for _, f in at_b}):
        sides = [",".join(str(x) for x, (s, e) in zip(ids, at) if before <= s and e <= end) for ids, at in ((a, at_a), (b, at_b))]
        groups.append("|".join(sides))
        before = end
    return len(a), len(b), ";".join(groups), links


@pytest.mark.parametrize("frequent", [0, 5, 100_000])
def test_alignment_equals_all_pairs_of_tokens(spark, byte_file, frequent):
    texts = [t if t is None or len(t) < 1000 else t[:400] for t in TEXTS]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, links string")
    aligned = alignment.align(docs, byte_file, Path(alignment.default_piece_file()).read_bytes())
    found = {r["doc_id"]: r for r in alignment.score_links(aligned, frequent).collect()}
    expected = [brute_alignment(byte_file, t) for t in texts]
    counts = Counter(link for *_, links in expected for link in links)
    highest = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
    assert len(found) == len(texts) and sum(n for n, *_ in expected) > 200
    for i, (n_a, n_b, groups, links) in enumerate(expected):
        row = found[i]
        assert (row["n_a"], row["n_b"], row["groups"], row["n_links"]) == (n_a, n_b, groups, len(links))
        assert row["n_groups"] == (groups.count(";") + 1 if groups else 0)
        assert row["n_best"] == sum(counts[x] == highest[x[1]] for x in links) and row["count_sum"] == sum(counts[x] for x in links)


def test_words_are_aligned_as_in_their_whole_text(byte_file):
    aligner = alignment.Aligner(byte_file, Path(alignment.default_piece_file()).read_bytes())
    assert aligner.cut
    draw = random.Random(2)
    texts = ["".join(draw.choice(["a", "b", "'s", "7", ",", " ", " ", "\n", "\t", "\u00a0", "é", "🙂"]) for _ in range(draw.randint(0, 25))) for _ in range(3000)]
    by_word = [(*found, links.tolist()) for *found, links in aligner.texts(texts)]
    aligner.cut, aligner.known = False, {}
    assert by_word == [(*found, links.tolist()) for *found, links in aligner.texts(texts)]


def test_alignment_of_no_texts(docs, byte_file):
    aligned = alignment.align(docs.limit(0), byte_file, Path(alignment.default_piece_file()).read_bytes())
    assert alignment.score_links(aligned).count() == 0


def brute_codes(x, parts, entries, rounds):
    cut = np.split(x, parts, axis=1)
    books = [p[:entries].copy() for p in cut]
    nearest = lambda p, b: ((p[:, None] - b[None]) ** 2).sum(axis=2).argmin(axis=1)
    for _ in range(rounds):
        for p, b in zip(cut, books):
            owner = nearest(p, b)
            for e in np.unique(owner):
                b[e] = p[owner == e].sum(axis=0) // (owner == e).sum()
    owners = [nearest(p, b) for p, b in zip(cut, books)]
    return ["".join(f"{c:02x}" for c in row) for row in zip(*owners)], sum(((p - b[o]) ** 2).sum(axis=1) for p, b, o in zip(cut, books, owners)), books


@pytest.mark.parametrize("entries", [1, 7, 256])
def test_vector_codes_equal_brute_force(spark, entries):
    draw = np.random.default_rng(entries)
    centres = draw.normal(size=(6, 8))
    x = np.concatenate([centres[draw.integers(0, 6, 900)] + 0.05 * draw.normal(size=(900, 8)), np.tile(centres[:1], (300, 1)), draw.integers(-2, 3, (300, 8))])
    bad = [None, [1.0] * 7 + [None], [float("nan")] + [0.0] * 7, [float("inf")] * 8, [], [1.0] * 4]
    rows = [(int(i), v.tolist(), "kept") for i, v in enumerate(x)] + [(-1 - i, v, "lost") for i, v in enumerate(bad)]
    vectors = spark.createDataFrame(rows, "vec_id int, v array<double>, code string").withColumnRenamed("code", "error")
    codes, books = vector_codes.compress(vectors.repartition(3).selectExpr("*", "error as note"), "vec_id", "v", parts=4, entries=entries)
    found = codes.toPandas().sort_values("vec_id")
    code, error, expected = brute_codes(np.floor(x * 1024).astype(np.int64), 4, entries, 4)
    assert found["code"].tolist() == code and found["error"].tolist() == error.tolist() and set(found["note"]) == {"kept"}
    assert all((a == b).all() for a, b in zip(books, expected))
    assert vector_codes.books_digest(books) == sha256(",".join(str(v) for b in expected for v in b.ravel()).encode()).hexdigest()


def test_vector_codes_of_no_vectors(spark):
    codes, books = vector_codes.compress(spark.createDataFrame([(1, None)], "vec_id int, v array<float>"), "vec_id", "v")
    assert codes.count() == 0 and codes.columns == ["vec_id", "code", "error"] and books == []
