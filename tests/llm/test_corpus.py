"""Corpus operators against brute force, exact round trips and held-out data, odd rows included."""

import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from keyfold.llm import (common, decontamination, language, maxent, pieces, pseudonyms, quality, secrets, simhash, templates,
                         token_files)
from keyfold.session import run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string"


def brute_fingerprint(text):
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(w[i:i + 3]) for i in range(len(w) - 2)] if len(w) >= 3 else [" ".join(w)] if w else []
    h = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_fingerprints_and_groups(spark, odd_docs, prose):
    near = [(900, prose[0][1]), (901, prose[1][1] + " x")]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(prose + near, SCHEMA))
    got = simhash.near_duplicates(docs).collect()
    prints = [(r.doc_id, r.text and r.text, brute_fingerprint(r.text)) for r in docs.collect()]
    assert Counter((r.doc_id, r.fingerprint % 2**64) for r in got) == Counter((i, f) for i, _, f in prints)
    group = {f: f for _, _, f in prints}
    for _ in group:
        for a in group:
            for b in group:
                if (a ^ b).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    first = {}
    for i, _, f in prints:
        first[group[f]] = min(x for x in (first.get(group[f]), i, math.inf) if x is not None)
    for r in got:
        assert (r.component_id if r.component_id is not None else math.inf) == first[group[r.fingerprint % 2**64]]


def test_groups_do_not_pass_through_the_driver(spark, prose, monkeypatch):
    plans = []

    def noted(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return common.stored(df, name)

    monkeypatch.setattr("keyfold.llm.simhash.stored", noted)
    monkeypatch.setattr("keyfold.llm.components.stored", noted)
    docs = spark.createDataFrame([*prose, (900, prose[0][1])], SCHEMA)
    noted(simhash.near_duplicates(docs), "groups")
    noted(corpus_pipeline.one_of_each_group(spark, docs, ""), "first-of-groups")
    assert any("SortMergeJoin" in p for p in plans)
    assert not any("Broadcast" in p for p in plans)


def test_anchors_miss_no_close_pair():
    draw = np.random.default_rng(1)
    base = draw.integers(-2**63, 2**63, 300)
    flips = [sum(1 << int(b) for b in draw.choice(64, draw.integers(0, 3), replace=False)) for _ in base]
    other = (base.view(np.uint64) ^ np.array(flips, np.uint64)).view(np.int64)
    who, anchor, home = simhash.anchors(base, 2)
    at_home = dict(zip(who[home], anchor[home]))
    who, anchor, _ = simhash.anchors(other, 2)
    near = set(zip(who, anchor))
    assert all((i, at_home[i]) in near for i in range(len(base)))


def test_quality_counts_and_noise(spark, odd_docs, prose):
    noise = [(999, " ".join("#%" + chr(33 + i * 7 % 90) * 3 for i in range(300)))]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(prose + noise, SCHEMA))
    got = quality.judged(docs).collect()
    expected = Counter()
    for r in docs.collect():
        text = r.text or ""
        w, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        twice = Counter(runs)
        covered = {k for i, x in enumerate(runs) if twice[x] > 1 for k in range(i, i + 5)}
        expected[r.doc_id, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                 len(covered), len(w) < 10 or 100 * len(covered) > 20 * len(w)] += 1
    assert expected == Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words,
                                r.base_failed) for r in got)
    kept = {r.doc_id for r in got if r.kept}
    assert 999 not in kept and len(kept & {i for i, _ in prose}) >= 38


def test_unusual_punctuation_raises_the_perplexity(spark, prose):
    usual = prose[0][1].replace(" ", ", ")
    rows = [(i, t.replace(" ", ", ")) for i, t in prose] + [(1, usual), (2, usual.replace(",", "\\"))]
    got = {r.doc_id: r.log_perplexity for r in quality.judged(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[2] > got[1]


def test_kneser_ney_sums_to_one():
    draw = np.random.default_rng(2)
    places = np.array([1 << 32, 1 << 24, 1 << 16, 1 << 8, 1])
    codes, counts = np.unique(draw.integers(0, 6, (4000, 5)) @ places, return_counts=True)
    model = quality.kneser_ney(codes, counts)
    for context in (codes[0] >> 8, 255 << 24 | 5):
        every = (np.full(256, context) << 8 | np.arange(256)).astype(np.uint64)
        assert np.exp(model.log_probability(every)).sum() == pytest.approx(1, abs=1e-4)


def test_benchmark_passages_are_found(spark, odd_docs, prose):
    items = [(i, " ".join(t.split()[10:45])) for i, t in prose[:5]] + [(50, None), (51, "")]
    changed = " ".join(w for k, w in enumerate(items[0][1].split()) if k % 9)
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([*prose, (800, prose[30][1] + " " + changed)], SCHEMA))
    found = decontamination.leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i, _ in prose[:5]} | {(800, prose[0][0])}


def test_a_large_benchmark_is_found_whole(spark, monkeypatch):
    # Made-up passages, a copy of each in some document.
    draw = random.Random(6)
    vocabulary = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(3000)]
    items = [(i, " ".join(draw.choices(vocabulary, k=30))) for i in range(1200)]
    docs = [(i, " ".join(draw.choices(vocabulary, k=40) + [t for _, t in items[i::300]])) for i in range(300)]
    args = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    every = {(i % 300, i) for i, _ in items}
    assert {(r.doc_id, r.item_id) for r in decontamination.leaks(*args).collect()} == every
    # The same in several passes over the documents.
    monkeypatch.setattr(decontamination, "INDEX_BYTES", 8 << 20)
    assert {(r.doc_id, r.item_id) for r in decontamination.leaks(*args).collect()} == every


def test_word_encoder_gives_the_ids_of_whole_texts(tokenizers):
    from tokenizers import Tokenizer

    name = os.path.join(tokenizers, "word_bpe_49k.json")
    with open(name, encoding="utf-8") as f:
        encoder = token_files.WordEncoder(f.read())
    odd = ["", " ", "It's 'quoted'. DON'T's' 's.", "…!a…! a.…", "x≮= ≠!", "ΟΔΟΣ. ΟΔΟΣ", "İstanbul, I É!", "A1.5% ²! Ⅷ.",
           "tab\tnew\r\nline x\u00a0y.", "中文。中文! 字,字", "<|endoftext|>. [UNK]! <s>, </s>! <S> </S>.", "a\u0301! e.\u0301"]
    rng, pool = random.Random(1), "aZé1 .,'!…#\n\t²Σßś中<>=|_-s/\u0301"
    odd += ["".join(rng.choices(pool, k=rng.randrange(1, 40))) for _ in range(3000)]
    exact = Tokenizer.from_file(name)
    for text, ids in zip(odd, encoder.encode(odd), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == exact.encode(text, add_special_tokens=False).ids, text


def test_token_files_match_the_tokenizer(spark, odd_docs, prose, tokenizers):
    from tokenizers import Tokenizer

    name = os.path.join(tokenizers, "word_bpe_49k.json")
    docs, path = odd_docs.select("doc_id", "text").union(spark.createDataFrame(prose, SCHEMA)), run_dir(spark, "ids")
    token_files.write_token_ids(docs, name, path)
    tokenizer, start, expected = Tokenizer.from_file(name), 0, []
    for r in sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id)):
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]
        expected.append((r.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert Counter(expected) == Counter(map(tuple, token_files.token_index(spark, path).collect()))


def test_secrets(spark, odd_docs):
    # All credentials here are made up for the test.
    cases = {1: 'é password = "hunter22" x', 2: "secret:token:abcdefg", 3: "AKIA" + "A1" * 8, 4: "f" * 24 + " " + "a" * 23,
             5: "key Zx9Qw2Er7Ty4Ui1Op8As and 550e8400-e29b-41d4-a716-446655440000", 6: "averyveryverylongplainword"}
    docs = spark.createDataFrame(list(cases.items()), SCHEMA)
    got = {r.doc_id: r.s for r in secrets.secret_spans(docs).select("doc_id", secrets.joined("spans").alias("s")).collect()}
    assert got == {1: "assign:2:22", 2: "", 3: "access:0:20", 4: "hex:0:24", 5: "entropy_base64:4:24", 6: ""}
    assert secrets.secret_spans(odd_docs).count() == 10


def test_window_entropy(spark):
    text = "aaaaaaaaaaabcdefghijk0123456789"
    windows = [Counter(text[i:i + 20]) for i in range(len(text) - 19)]
    most = max(-sum(n / 20 * math.log2(n / 20) for n in w.values()) for w in windows)
    row = spark.createDataFrame([(text,)], "t string").select(secrets.highest_entropy(secrets.F.col("t"), 20)).first()
    assert row[0] == pytest.approx(most)


def test_language_is_learned(spark, odd_docs, prose):
    other = [(i + 1000, t.translate(str.maketrans("abcdefghij", "qrstuvwxyz"))) for i, t in prose]
    docs = spark.createDataFrame([(i, t, "aa" if i < 1000 else "bb") for i, t in prose + other], SCHEMA + ", lang string")
    model = language.train(docs.where("doc_id % 4 <> 2"))
    held = language.identified(docs.where("doc_id % 4 = 2"), model).collect()
    assert held and all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in held)
    odd = language.identified(odd_docs, model).collect()
    assert {r.doc_id for r in odd if r.lang_pred == "und"} == {1, 2, 3, 5} and len(odd) == 10


def test_recurring_lines_stay_once(spark, odd_docs):
    long = "visit our page number 12 for more of the same words as ever before today or later on"
    rows = [(1, "own first\n" + long), (2, long.replace("12", "77") + "\nown second"), (3, long.replace("ever", "never")),
            (4, "short line\n"), (5, "short line\n"), (6, None)]
    got = {r.doc_id: r.text for r in templates.without_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: rows[0][1], 2: "own second", 3: "", 4: "short line\n", 5: "short line\n", 6: None}
    assert Counter(r.text for r in templates.without_recurring_lines(odd_docs).collect()) == Counter(
        r.text for r in odd_docs.collect())


def test_lines_with_changes_in_several_places_recur(spark):
    line = "dear {} we thank you for your order of {} which leaves our house on {} and will reach you by {} at the latest"
    rows = [(1, line.format("ann", "tea", "monday", "friday")), (2, line.format("bob", "tea", "sunday", "tuesday")),
            (3, " ".join(f"w{chr(97 + i)}" if i > 6 else w for i, w in enumerate(line.split())))]
    rows = [(i, t.replace("dear bob", "dear ann")) for i, t in rows]
    got = {r.doc_id: r.text for r in templates.without_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: rows[0][1], 2: "", 3: rows[2][1]}


def test_short_lines_of_many_documents_stay_once(spark):
    rows = [(i, f"read more here\n}}\n\npage {i} of ours\nown {chr(97 + i)}") for i in range(6)] + [
        (i, "seldom seen\nseldom seen\nseldom seen") for i in (7, 8)]
    got = {r.doc_id: r.text for r in templates.without_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: t.replace("read more here\n", "") if 0 < i < 6 else t for i, t in rows}


def test_an_unrelated_line_with_an_equal_stretch_hides_no_match(spark):
    line = [f"w{chr(97 + i)}" for i in range(24)]
    # Made-up decoys: each shares the leading tokens and one stretch with the line, and comes first.
    decoys = [" ".join(w if j < 2 or 2 + 3 * k <= j < 5 + 3 * k else f"d{chr(97 + k)}{chr(97 + j)}"
                       for j, w in enumerate(line)) for k in range(8)]
    rows = [*enumerate(decoys), (10, " ".join(line)), (11, " ".join(line[:-1] + ["other"]))]
    got = {r.doc_id: r.text for r in templates.without_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == dict(rows) | {11: ""}


def test_many_unrelated_lines_with_equal_stretches_hide_no_match(spark):
    line = [f"w{chr(97 + i)}" for i in range(24)]
    # Made-up decoys: for any two stretches, five earlier lines share just these with the line.
    decoys = [" ".join(w if j < 2 or (j - 2) // 3 in pair else f"d{chr(97 + n // 26)}{chr(97 + n % 26)}{chr(97 + j)}"
                       for j, w in enumerate(line)) for n, pair in enumerate([*combinations(range(8), 2)] * 5)]
    rows = [*enumerate(decoys), (200, " ".join(line)), (201, " ".join(line[:-1] + ["other"]))]
    got = {r.doc_id: r.text for r in templates.without_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == dict(rows) | {201: ""}


def test_common_lines_of_code_stay(spark):
    rows = [(i, f"def f{chr(97 + i)}(x):\n    if x is None:\n        return None\n    x = x + {i}\n    return x\n\n# {i}")
            for i in range(6)]
    got = {r.doc_id: r.text for r in templates.without_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == dict(rows)


def test_texts_that_share_an_id_lose_their_own_lines(spark):
    line = "these are the terms of use that all pages of this site repeat at their very end"
    rows = [(1, line), (2, "first\n" + line), (2, line + "\nsecond"), (2, line + "\nsecond"), (3, f"a\n{line}\nb\n{line}\n")]
    got = [(r.doc_id, r.text, r.n_dropped) for r in
           templates.without_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(got) == [(1, line, 0), (2, "first", 1), (2, "second", 1), (2, "second", 1), (3, "a\nb\n", 2)]


def test_pieces_round_trip(spark, odd_docs, prose, tokenizers):
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(prose, SCHEMA))
    got = pieces.encoded(docs, os.path.join(tokenizers, "piece_bpe_32k.model")).collect()
    assert Counter(r.decoded for r in got) == Counter(r.text or "" for r in docs.collect())
    assert all(r.n_pieces == len(r.ids) for r in got)


def test_pseudonyms_keep_format_and_links(spark, odd_docs):
    # Personal data made up for the test.
    text = "card 4785380592391139, no card 4785380592391138, +1 (743) 555-3824, 10.2.3.4, a.b1@mail.example.com, 2024-02-29"
    docs = spark.createDataFrame([(1, text), (2, "x " + text)], SCHEMA)
    one, two = sorted(pseudonyms.pseudonymised(docs, "k").collect())
    assert two.text == "x " + one.text and one.kinds == ["card", "phone", "ip", "email", "date"]
    for gone in ("4785380592391139", "555-3824", "10.2.3.4", "a.b1@", "2024-02-29"):
        assert gone not in one.text
    assert "no card 4785380592391138" in one.text
    digits = [int(d) for d in re.search(r"card (\d{16}),", one.text)[1]][::-1]
    assert sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0
    assert re.search(r"\+\d \(\d{3}\) \d{3}-\d{4}, [\d.]+, [a-z]\.[a-z]\d@mail\.example\.com, \d{4}-\d\d-\d\d$", one.text)
    assert Counter(r.text for r in pseudonyms.pseudonymised(odd_docs, "k").collect()) == Counter(
        r.text for r in odd_docs.collect())


def test_personal_data_next_to_other_digits(spark):
    # Personal data made up for the test.
    card, phone = "4111111111111111", "555-123-4567"
    texts = [f"{card} 12/27", f"{card} 124", f"tel:{phone} 100", f"{card} {phone}", f"12 34 4111 1111 1111 1111 {phone}",
             f"{card} 10.2.3.4", f"{card} 555.123.4567", "1234567890123 12"]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    got = sorted(pseudonyms.pseudonymised(docs, "k").collect())
    assert [r.kinds for r in got] == [["card"], ["card"], ["phone"], ["card", "phone"], ["card", "phone"], ["card", "ip"],
                                      ["card", "phone"], []]
    assert got[0].text.endswith(" 12/27") and got[2].text.endswith(" 100") and got[7].text == texts[7]
    assert got[0].text[:16] == got[3].text[:16] != card and phone not in got[3].text + got[2].text + got[4].text


def test_a_card_is_found_anywhere_in_a_long_run_of_digits(spark):
    # A well-known test number among made-up groups that fail the check.
    card, other = "4111 1111 1111 1111", "1000"
    rows = [(i, " ".join([other] * i + [card] + [other] * (250 - i))) for i in (0, 1, 46, 47, 48, 49, 120, 249, 250)]
    rows.append((300, "7" * 100_000))
    for r in pseudonyms.pseudonymised(spark.createDataFrame(rows, SCHEMA), "k").collect():
        assert card not in r.text and (r.doc_id == 300 or "card" in r.kinds), r.doc_id


def test_plans_do_not_show_the_key(spark):
    found = pseudonyms.pseudonymised(spark.createDataFrame([(1, "call 555-123-4567")], SCHEMA), "hidden-key-1")
    found.collect()
    assert "hidden-key-1" not in found._jdf.queryExecution().toString()


def test_language_model_scores(spark, odd_docs, prose):
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(prose, SCHEMA)).selectExpr(
        "*", "coalesce(doc_id % 5 = 1, false) AS test")
    texts = [(r.doc_id, r.test, [*WORD.findall((r.text or "").lower()), None]) for r in docs.collect()]
    seen = Counter(w for _, test, words in texts if not test for w in words)
    n, v = sum(seen.values()), len(seen)
    got = {r.doc_id: r for r in maxent.scored(docs, "test").collect()}
    for i, _, words in texts:
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(seen[w] > 0 for w in words), n)
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words))
        assert r.score < 0


def test_empty_tables(spark, tokenizers):
    none = spark.createDataFrame([], SCHEMA + ", lang string, test boolean")
    items, path = spark.createDataFrame([], "item_id long, text string"), run_dir(spark, "ids")
    token_files.write_token_ids(none, os.path.join(tokenizers, "word_bpe_49k.json"), path)
    for df in (quality.judged(none), decontamination.leaks(none, items), simhash.near_duplicates(none),
               token_files.token_index(spark, path), secrets.secret_spans(none),
               language.identified(none, language.train(none)), templates.without_recurring_lines(none),
               pieces.encoded(none, os.path.join(tokenizers, "piece_bpe_32k.model")), pseudonyms.pseudonymised(none, "k"),
               maxent.scored(none, "test")):
        assert df.count() == 0
