"""Text operators on small rows built here, odd ones included.  All texts and personal data are made up."""

import itertools
import os
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from statforge.llm import fingerprints, language, licenses, mixing, near_duplicates, personal_data, repeated_passages, tokens

SCHEMA = "doc_id bigint, text string, lang string, source string, mix string, n_hidden string, removed string, ids string, license string, language string"


def table(spark, rows):
    """Documents with further columns that are called like the operators' results."""
    return spark.createDataFrame([(*r, *["old"] * (10 - len(r))) for r in rows], SCHEMA)


def prose(seed, n=60):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghij"), 5)) for _ in range(n)) + "."


ODD = [(1, None, None, None), (2, "", "en", "a"), (3, " \n ", None, "a"), (4, "!!! 123", "en", None), (5, "one word", "en", "a"), (5, "one word", "en", "a"), (None, prose(1), "en", "b"), (6, prose(2, 30_000), "en", "b")]


@pytest.fixture(scope="module")
def model():
    return Path(tokens.default_file()).read_text(encoding="utf-8")


OPERATORS = {
    "mix": lambda d, m: mixing.mix(d, mixing.word_count(F.col("text")), mixing.letter_share(F.col("text"))),
    "n_hidden": lambda d, m: personal_data.hide_personal_data(d, "k"),
    "removed": lambda d, m: repeated_passages.remove_repeated_passages(d),
    "ids": lambda d, m: tokens.decode(tokens.encode(d, m), m),
    "license": lambda d, m: licenses.find_licenses(d, path="source"),
    "language": lambda d, m: language.identify_language(d, language.language_prototypes(d)),
}


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_odd_rows_empty_tables_and_clashing_names(spark, model, name):
    docs = table(spark, ODD)
    got = OPERATORS[name](docs, model)
    assert sorted(got.columns) == sorted(docs.columns)
    rows = got.collect()
    assert len(rows) == len(ODD)
    assert all(r[name] != "old" for r in rows)
    texts = sorted((r["text"] or "" for r in rows))
    assert texts == sorted(r[1] or "" for r in ODD)
    assert OPERATORS[name](docs.where("false"), model).collect() == []


def test_targets_are_shared_by_weight_up_to_twice_a_source(spark):
    sizes = {"a": 100, "b": 400, "c": 300, None: 200}
    df = spark.createDataFrame([*sizes.items()], "source string, source_size bigint")
    got = {r["source"]: r["target"] for r in mixing.source_targets(df).collect()}
    want, weights, left = {}, {"a": 5, "b": 2, "c": 1, None: 5}, 1500.0
    while True:
        free = [s for s in sizes if s not in want]
        share = left / sum(weights[s] for s in free)
        over = [s for s in free if share * weights[s] > 2 * sizes[s]]
        if not over:
            want |= {s: share * weights[s] for s in free}
            break
        for s in over:
            want[s] = 2.0 * sizes[s]
            left -= want[s]
    assert got == pytest.approx(want)


def test_mix_meets_its_targets_and_repeats_itself(spark):
    rows = [(i, "w " * (1 + i % 40), "en", "big" if i % 3 else f"s{i % 5}") for i in range(3000)]
    docs = table(spark, rows).select("doc_id", "source", "text")
    take = lambda d: mixing.mix(d, mixing.word_count(F.col("text")), F.lit(1.0)).select("doc_id", "source", "mix.*").toPandas().sort_values("doc_id")
    first, again = take(docs), take(docs.repartition(7))
    assert first.taken.tolist() == again.taken.tolist()
    assert (first.taken <= 2 * first["size"]).all() and (first.taken % first["size"] == 0).all()
    for _, g in first.groupby("source"):
        assert abs(g.taken.sum() - g.target.iloc[0]) <= g["size"].max()


def test_heavier_documents_are_drawn_more_often(spark):
    df = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.when(F.col("id") < 2000, 1.0).otherwise(0.2).alias("q"))
    got = mixing.mix(df, F.lit(1).cast("long"), F.col("q"), total=0.3).where("mix.taken > 0").toPandas()
    assert len(got) == pytest.approx(1200, abs=1)
    assert (got.doc_id < 2000).sum() > 3 * (got.doc_id >= 2000).sum()


def test_sketches_estimate_jaccard_likeness(spark):
    a = prose(3, 2000)
    b = " ".join(a.split()[:1500]) + " " + prose(4, 500)
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in (a, b)]
    exact = len(sets[0] & sets[1]) / len(sets[0] | sets[1])
    row = spark.createDataFrame([(a, b)], "a string, b string").select(
        fingerprints.resemblance(fingerprints.sketch(F.col("a")), fingerprints.sketch(F.col("b"))).alias("j"),
        fingerprints.resemblance(fingerprints.sketch(F.col("a")), fingerprints.sketch(F.upper("a"))).alias("same"),
    ).first()
    assert row["j"] == pytest.approx(exact, abs=0.08) and row["same"] == 1


def test_followers_go_round_in_key_order(spark):
    got = fingerprints.followers(spark.createDataFrame([(i * 3,) for i in range(200)], "k bigint"), "k")
    assert {r["k"]: r["next_key"] for r in got.collect()} == {i * 3: (i + 1) % 200 * 3 for i in range(200)}


def test_language_is_recognised_on_texts_left_out_of_training(spark):
    words = {"x": ["bara", "keto", "lumi", "sora"], "y": ["schni", "pfork", "wult", "grakt"]}
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(words[k], 12)), k, "a") for i, k in enumerate("xy" * 40)]
    docs = table(spark, rows)
    learned = language.language_prototypes(docs.where("doc_id < 60"))
    got = language.identify_language(docs.where("doc_id >= 60"), learned).select("lang", "language.*").collect()
    assert all(r["lang"] == r["lang_pred"] and 0 <= r["score"] <= 1 for r in got)


def test_permutations_are_one_to_one(spark):
    a, b = F.lit(7).cast("bigint"), F.lit(11).cast("bigint")
    got = [r[0] for r in spark.range(77).select(personal_data.permuted(F.col("id"), a, b, "k", "t")).collect()]
    assert sorted(got) == list(range(77)) and got != list(range(77))


def test_personal_data_keeps_its_format_and_links(spark):
    secret = ["4111 1111 1111 1111", "+1 (743) 555-3824", "10.20.30.40", "1987-02-28", "31.12.1999", "jo.doe@mail.example.com", "AKIA" + "ABCD" * 4]
    kept = ["4111 1111 1111 1112", "2023-02-30", "999.1.1.1", "Version 2.0."]
    text = "Start\n " + ", ".join(secret + kept) + " end"
    rows = personal_data.hide_personal_data(table(spark, [(1, text, "en", "a"), (2, "x " + secret[0] + " y", "en", "a")]), "k").orderBy("doc_id").collect()
    new = rows[0]["text"]
    assert rows[0]["n_hidden"] == len(secret) and not any(s in new for s in secret) and all(k in new for k in kept)
    card = re.search(r"(\d{4} ){3}\d{4}", new)[0]
    digits = [int(c) for c in card if c != " "][::-1]
    assert sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0
    assert rows[1]["text"] == f"x {card} y"


def test_personal_data_is_found_beside_other_numbers_and_in_other_forms(spark):
    card, long = "4111 1111 1111 1111", "Ab1" * 60  # all values are made up for this test
    texts = [
        f"{card} 12/27", f"{card} 123", "order 12 4111111111111111", f"1234 {card} 12", f"{card} {card}", f"Password: {long}", f"API_KEY={long}",
        "1985-03-14T09:30", "03/14/1985", "7 1985-03-14 1234 5678",
    ]
    rows = personal_data.hide_personal_data(table(spark, [(i, t, "en", "a") for i, t in enumerate(texts)]), "k").orderBy("doc_id").collect()
    new = [r["text"] for r in rows]
    assert [r["n_hidden"] for r in rows] == [1, 1, 1, 1, 2, 1, 1, 1, 1, 1]
    other = new[0][: len(card)]
    assert other != card and new[:5] == [f"{other} 12/27", f"{other} 123", f"order 12 {other.replace(' ', '')}", f"1234 {other} 12", f"{other} {other}"]
    assert new[5].startswith("Password: ") and new[6].startswith("API_KEY=") and not any("Ab1" in t for t in new[5:7]) and list(map(len, new)) == list(map(len, texts))
    assert new[7].endswith("T09:30") and not any("1985" in t for t in new[7:])


def test_repeated_passage_stays_in_its_first_document_only(spark):
    shared = " ".join(prose(s, 12).capitalize() for s in range(50, 56))
    rows = [(i, f"{prose(i + 100)}\nAb c{i}. {shared} {prose(i + 200)}", "en", "a") for i in range(6)] + [(9, prose(300), "en", "a")]
    got = {r["doc_id"]: r for r in repeated_passages.remove_repeated_passages(table(spark, rows)).collect()}
    own = {r[0]: r[1] for r in rows}
    assert got[0]["text"] == own[0] and got[9]["text"] == own[9]
    for i in range(1, 6):
        assert shared not in got[i]["text"] and prose(i + 100) in got[i]["text"] and prose(i + 200) in got[i]["text"]
        assert "".join(own[i][s["start"] : s["end"]] for s in got[i]["removed"]) == "".join(re.findall(r"[A-Z][^.]*\.", shared))


def test_repeated_lines_and_lists_of_short_lines_go_from_later_documents(spark):
    header = "This page was made for all readers of ours"
    items = "\n".join(prose(i + 400, 2)[:-1] for i in range(30))
    rows = [(i, f"{prose(i + 100)}\n{header}\n{prose(i + 200)}\n{items}\n{prose(i + 300)}", "en", "a") for i in range(3)]
    got = {r["doc_id"]: r["text"] for r in repeated_passages.remove_repeated_passages(table(spark, rows)).collect()}
    assert got[0] == rows[0][1]
    for i in (1, 2):
        assert got[i] == f"{prose(i + 100)}\n{prose(i + 200)}\n{prose(i + 300)}"


def test_first_of_equal_passages_in_one_text_stays():
    line = "one two three four five six seven eight"
    assert repeated_passages.repeated_spans(f"{line}\n{line}\nother words", set()) == [(len(line) + 1, 2 * len(line) + 1)]
    assert len(repeated_passages.repeated_spans("a b\n" * 20, set())) == 16


def test_licences_are_found_and_inherited_from_the_nearest_directory(spark):
    files = [
        ("r/LICENSE", licenses.NOTICES[3][1]), ("r/a/x.py", "import os"), ("r/a/b/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."),
        ("r/a/b/c/y.py", "pass"), ("r/a/b/z.py", "# Licensed under CC BY-NC 4.0.\nx = 1"), ("q/w.py", "the license of a dog"), (None, "Released under the MIT License."), ("r/a/n.py", None),
    ]
    got = {(r["path"]): (r["license"]["name"], r["license"]["origin"]) for r in licenses.find_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {
        "r/LICENSE": ("MIT", "notice"), "r/a/x.py": ("MIT", "directory"), "r/a/b/COPYING.txt": ("GPL-3.0", "notice"), "r/a/b/c/y.py": ("GPL-3.0", "directory"),
        "r/a/b/z.py": ("CC-BY-NC-4.0", "notice"), "q/w.py": (None, None), None: ("MIT", "notice"), "r/a/n.py": ("MIT", "directory"),
    }


def test_standard_headers_get_their_own_names(spark):
    gnu = "This {} is free software; you can redistribute it and/or modify\n * it under the terms of the GNU {}General Public License as published by\n * the Free Software Foundation; either version {} of the License, or\n * (at your option) any later version."
    bsd = "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the following conditions are met:\n * 1. Redistributions of source code must retain the above copyright notice,\n *    this list of conditions and the following disclaimer.\n * 2. Redistributions in binary form must reproduce the above copyright notice,\n *    this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
    headers = {
        "GPL-2.0": gnu.format("program", "", 2), "GPL-3.0": gnu.format("program", "", 3), "LGPL-2.1": gnu.format("library", "Lesser ", 2.1), "LGPL-3.0": gnu.format("library", "Lesser ", 3),
        "AGPL-3.0": gnu.format("program", "Affero ", 3), "BSD-2-Clause": bsd, "BSD-3-Clause": bsd + "\n * 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or\n *    promote products derived from this software without specific prior written permission.",
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any\n * purpose with or without fee is hereby granted, provided that the above\n * copyright notice and this permission notice appear in all copies.",
    }
    files = [(name, f"/*\n * Copyright (C) 2020 Jo Doe\n *\n * {text}\n *\n * This comes without any warranty.\n */\nint x;") for name, text in headers.items()]
    got = {r["path"]: r["license"]["name"] for r in licenses.find_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {name: name for name in headers}


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)  # so that groups are cut into blocks
    base = prose(7, 200).split()
    rows = [(i, " ".join(base[:i] + ["new"] * (i % 4) + base[i:]), "en", "a") for i in range(30)]
    rows += [(100 + i, prose(i, 80), "en", "a") for i in range(10)] + [(200 + i, prose(0, 80).upper(), "en", "a") for i in range(5)]
    rows += [(300, None, None, None), (301, "", "en", "a"), (302, "Two words", "en", "a"), (303, "two words!", "en", "a"), (304, "?!", "en", "a")]
    sets = {}
    for i, t, *_ in rows:
        w = re.findall(r"[^\W_]+", (t or "").lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links, first = dict.fromkeys(sets, 0), {i: i for i in sets}
    pairs = [(a, b) for a, b in itertools.combinations(sorted(sets), 2) if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    for a, b in pairs:
        links[a], links[b] = links[a] + 1, links[b] + 1
    for _ in sets:
        for a, b in pairs:
            first[a] = first[b] = min(first[a], first[b])
    got = near_duplicates.near_duplicate_classes(table(spark, rows)).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in got} == {i: (first[i], links[i]) for i in sets}
    assert near_duplicates.near_duplicate_classes(table(spark, rows).where("false")).collect() == []


def test_tokens_equal_those_of_the_tokenizer(spark, model):
    odd = ["it's  a\n\n test\t\tx ", " <|endoftext|>a<|endoftext|><|endoftext|> ", "é́ ½²Ⅷ १२ 😀😀 x\x00y", "a  b　c\x85d", "", "ab " * 500, "\U0001e6c0're \U0001e6c0!a"]
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = tokens.decode(tokens.encode(table(spark, [(i, t, "en", "a") for i, t in enumerate(odd)]), model, frequent_words=3), model)
    for r in got.collect():
        ids = reference.encode(odd[r["doc_id"]], add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        assert r["text"] == reference.decode(ids, skip_special_tokens=False) == odd[r["doc_id"]]


@pytest.mark.parametrize("quality", [0.0, 0.1, 1.0])
def test_mix_meets_the_target_of_sources_with_poor_texts(spark, quality):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"))
    taken = mixing.mix(docs, F.lit(100).cast("long"), F.lit(quality), total=0.8).agg(F.sum("mix.taken")).first()[0]
    assert abs(taken - 160_000) <= 50


def test_long_numbers_keep_pseudonyms_of_their_own(spark):
    numbers = ["999999999999999999", "000000000999999999", "999999999000000000", "000000000000000000"]
    rows = spark.createDataFrame([(n,) for n in numbers], "n string")
    got = {r[0] for r in rows.select(personal_data.permuted_digits(F.col("n"), "k", "card")).collect()}
    assert len(got) == len(numbers) and all(len(n) == 18 for n in got)


def test_secrets_in_settings_are_hidden(spark):
    # Made-up secrets.
    docs = table(spark, [(1, '{"password": "abcDEF123456xyz"}', "en", "a"), (2, 'secret_key = "abcDEF123456xyz"', "en", "a")])
    assert all("abcDEF123456xyz" not in r["text"] for r in personal_data.hide_personal_data(docs, "k").collect())
