"""Byte-pair encoding, prefix tries and periodic runs against the public library and brute force."""

import collections
import hashlib
import os
import random

import numpy as np
import tiktoken

from keyfold.llm import byte_pairs, prefix_trie, repetitions


def library_codec(ranks):
    return tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_byte_pairs_equal_the_library(spark, odd_docs, prose, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    more = [(500, "it's  \t\n 12345 <|endoftext|> ǅ ٣ 👩‍👩‍👧 a b c \x1c\x85"), (501, "ab" * 40_000), (502, "\x00﻿")]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(prose + more, "doc_id long, text string"))
    library = library_codec(byte_pairs.load_ranks(path))
    texts = [(r.doc_id, r.text or "") for r in docs.collect()]
    got = byte_pairs.decoded(byte_pairs.encoded(docs, path), path).collect()
    assert collections.Counter((r.doc_id, tuple(r.ids), bytes(r.bytes)) for r in got) == collections.Counter(
        (i, tuple(library.encode_ordinary(t)), t.encode()) for i, t in texts)


def test_byte_pairs_with_ranks_in_any_order():
    """In made-up vocabularies a merge often makes a pair that comes before the one just merged."""
    draw = random.Random(4)
    for _ in range(300):
        tokens = {bytes([b]) for b in range(256)}
        while len(tokens) < 256 + 25:
            tokens.add("".join(draw.choices("abc", k=draw.randint(2, 5))).encode())
        order = sorted(tokens)
        draw.shuffle(order)
        ranks = {t: i for i, t in enumerate(order)}
        library, codec = library_codec(ranks), byte_pairs.Codec(ranks)
        for text in ("".join(draw.choices("abc", k=draw.randint(1, 40))) for _ in range(10)):
            assert np.frombuffer(codec.encode(text), "<i4").tolist() == library.encode_ordinary(text)


def brute_runs(words, least_length, least_exponent):
    found, n = set(), len(words)
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            run = words[i:j + q]
            if len(run) >= max(least_length, least_exponent * q) and not any(
                    run[p:] == run[:-p] for p in range(1, q)):
                found.add((i, len(run), q))
            i = j + 1
    return sorted(found)


def test_runs_equal_brute_force():
    draw = random.Random(1)
    for _ in range(400):
        texts = []
        for _ in range(3):
            words = [w.encode() for w in draw.choices("abcd"[:draw.randint(1, 4)], k=draw.randint(0, 50))]
            if words and draw.random() < 0.5:
                a, p = draw.randrange(len(words)), draw.randint(1, 8)
                words[a:] = (words[a:a + p] * len(words))[:len(words) - a]
            texts.append(words)
        for least in ((6, 4), (2, 2), (9, 3)):
            got = [[tuple(r) for r in found.tolist()] for found in repetitions.text_runs(texts, *least)]
            assert got == [brute_runs(words, *least) for words in texts]


def test_repeated_periods_go(spark, odd_docs):
    more = [(500, "x\ta b a b\na b a b  c"), (501, "ja " * 5), (502, "ja " * 6), (503, "ja ja " * 6)]
    docs = odd_docs.select("doc_id", "text", "line").union(
        spark.createDataFrame(more, "doc_id long, text string").selectExpr("*", "1"))
    rows = repetitions.without_repetitions(docs).collect()
    got = {r.doc_id: (r.text, [tuple(x) for x in r.runs]) for r in rows}
    assert len(rows) == docs.count()
    assert got[500] == ("x a b c", [(1, 8, 2)])
    assert got[501] == ("ja ja ja ja ja", []) and got[502] == ("ja", [(0, 6, 1)]) and got[503][1] == [(0, 6, 1)]
    assert got[1] == got[2] == got[3] == ("", []) and got[8] == ("same words here again", [(0, 160, 4)])
    assert repetitions.without_repetitions(docs.limit(0)).collect() == []


def brute_trie(turns, conversations):
    """Nodes from whole sequences; made-up turns of one conversation have different numbers."""
    said = {c: [] for c in conversations}
    for c, turn, role, text in sorted(turns, key=lambda t: (t[0] is None, t[0] or 0, t[1] is not None, t[1] or 0)):
        if c is not None:
            said[c].append((role or "", text or ""))
    members = collections.defaultdict(list)
    for c in sorted(said):
        for d in range(len(said[c]) + 1):
            members[tuple(said[c][:d])].append(c)
    children = collections.Counter(k[:-1] for k in members if k)
    leaves, saved = collections.Counter(), collections.Counter()
    for k, m in members.items():
        for d in range(len(k) + 1):
            leaves[k[:d]] += children[k] == 0
            saved[k[:d]] += (len(m) - 1) * len(k[-1][1]) if k else 0
    return sorted((m[0], len(k), members[k[:-1]][0] if k else -1, len(m), children[k], leaves[k], saved[k], hashlib.sha256(
        ",".join(str(c) for c in m if len(said[c]) == len(k)).encode()).hexdigest()) for k, m in members.items())


def test_trie_equals_brute_force(spark):
    """Made-up chats: short ones from few texts, long ones that part late, exact copies and odd turns."""
    draw = random.Random(6)
    turns = [(c, t, draw.choice(["user", "bot"]), draw.choice(["ä", "yes", ""])) for c in range(60)
             for t in range(draw.randint(1, 4))]
    long = [("user", f"turn {i}") for i in range(150)]
    turns += [(100 + c, i, *turn) for c in range(4) for i, turn in enumerate(long[:150 - 20 * c] + [("bot", "end")] * (c % 2))]
    turns += [(200 + c, i, *turn) for c in range(30) for i, turn in enumerate(long[:9])]
    turns += [(300, None, None, None), (300, 0, "user", None), (None, 1, "user", "lost")]
    conversations = sorted({t[0] for t in turns if t[0] is not None} | {400, 401})
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS depth", "2 AS key")
    ids = spark.createDataFrame([(c,) for c in [*conversations, None, 400]], "conv_id long")
    got = sorted(tuple(-1 if v is None else v for v in r) for r in prefix_trie.prefix_trie(rows, ids).collect())
    assert got == brute_trie(turns, conversations)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(turns, turns.select("conv_id")).collect() == []
