"""Conversation operators and piece encoding on small made-up rows, compared with plain versions."""

import hashlib
import itertools
import os
import re
from collections import defaultdict

import numpy as np
import pytest

from cohortkit.llm import conversation_repair as repair
from cohortkit.llm import piece_bpe, prefix_trie
from cohortkit.llm.ordered_digest import ordered_digest

TURNS = "conv_id long, turn long, role string, text string, node string, fault int"


def plain_trie(rows, ids):
    turns = {c: [] for c in ids if c is not None}
    for c, turn, role, text, *_ in rows:
        if c is not None:
            turns.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(v)) for c, v in turns.items()}
    members, below = defaultdict(list), defaultdict(set)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
            if d:
                below[path[: d - 1]].add(path[:d])
    leaves, saved, found = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        words = len(node[-1][1].split()) if node else 0
        leaves[node] = sum(leaves[n] for n in below[node]) or 1
        saved[node] = sum(saved[n] for n in below[node]) + (len(members[node]) - 1) * words
    for node, of in members.items():
        ends = ",".join(str(c) for c in sorted(of) if len(paths[c]) == len(node))
        found.add((min(of), len(node), min(members[node[:-1]]) if node else None, len(of), len(below[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return found


def test_trie_of_short_and_long_conversations(spark):
    rng = np.random.default_rng(3)
    rows = [(c, t, "user", f"word {rng.integers(3)}", "x", 1) for c in range(1200) for t in range(rng.integers(0, 6))]
    for c, fork in ((2000, 0), (2001, 20), (2002, 290), (2003, 299)):  # three levels of bands
        rows += [(c, t, "user", f"turn {t}" if t < fork else f"own {c} turn {t}", "x", 1) for t in range(300)]
    rows += [(3000, None, None, None, None, None), (3000, 1, "user", "a  b", None, 1), (3000, 1, "user", "a  b", None, 1), (None, 1, "user", "lost", None, 1)]
    ids = [*range(1300), 2000, None]
    found = prefix_trie.build_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect()
    assert {tuple(r) for r in found} == plain_trie(rows, ids) and len(found) == len(set(found))


def test_trie_without_conversations(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie.build_trie(none).count() == 0
    alone = prefix_trie.build_trie(none, spark.createDataFrame([(5,), (3,)], "conv_id long")).collect()
    assert [(r.conv_id, r.depth, r.n_convs, r.n_leaves) for r in alone] == [(3, 0, 2, 1)]


def plain_edits(symbols):
    """The cheapest edits by trying all of them, with up to two insertions in each gap."""
    best = (10**9, "")
    options = {c: ["D"] if c == "x" else ["D", "K", "Ru", "Ra"] for c in symbols}
    gaps = [[""], ["u", "a", "ua", "au", ""]]
    for choice in itertools.product(*(options[c] for c in symbols)):
        for gap in itertools.product(gaps[1], repeat=len(symbols) + 1):
            roles, audit, cost = gap[0], "I" * len(gap[0]), 5 * sum(map(len, gap))
            for symbol, edit, after in zip(symbols, choice, gap[1:]):
                roles += (symbol.lower() if edit == "K" else edit[1:]) + after
                audit += edit[0] + "I" * len(after)
                cost += {"D": 2, "K": 0, "R": 1}[edit[0]] + 5 * (edit != "D" and symbol.isupper())
            if (cost, audit) < best and re.fullmatch("(s?(ua)+)?", roles):
                best = cost, audit
    return best


def test_cheapest_edits_equal_a_full_search():
    for n in range(4):
        for symbols in itertools.product("suoxUa", repeat=n):
            assert repair.plan_edits("".join(symbols)) == plain_edits(symbols)


def test_long_runs_cost_what_their_single_turns_cost():
    cost, audit = repair.plan_edits("u" * 5001)
    assert (cost, len(audit)) == (2502, 5001) and set(audit) == {"D", "K", "R"}
    assert repair.plan_edits("ua" * 3000) == (0, "K" * 6000)


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind.", "x", 1), (1, 2, "user", "Hello!", "x", 1), (1, 2, "user", "Hello!", "x", 1), (1, 5, "assistant", " \t", "x", 1),
        (2, None, None, None, None, None), (2, 1, "tool", "Result.", "x", 1), (None, 1, "user", "Who?", None, 1), (None, 2, "assistant", "You.", None, 1),
    ]
    found = repair.repair_conversations(spark.createDataFrame(rows, TURNS)).collect()
    reports = {r.conv_id: tuple(r.report) for r in found if r.place == 0}
    assert reports == {1: (3, 1, 1, 0, 1, 6, "RRDD"), 2: (0, 1, 0, 0, 1, 4, "DD"), None: (0, 0, 0, 0, 0, 0, "KK")}
    left = sorted((r.place, r.role, r.text) for r in found if r.conv_id == 1 and r.place and r.edit != "D")
    assert left == [(1, "user", "Be kind."), (2, "assistant", "Hello!")]
    assert repair.repair_conversations(spark.createDataFrame([], TURNS)).count() == 0


def test_digest_of_a_group_over_many_batches(spark):
    rows = [(k, i, None if i == 7 else str(i)) for k in (None, 1, 2) for i in range(25_000 if k == 1 else 9)]
    found = ordered_digest(spark.createDataFrame(rows, "k long, i long, s string"), ["k"], ["i"], "s", ",").collect()
    joined = lambda n: ",".join("" if i == 7 else str(i) for i in range(n)).encode()
    assert {r.k: r.sha256 for r in found} == {k: hashlib.sha256(joined(25_000 if k == 1 else 9)).hexdigest() for k in (None, 1, 2)}


@pytest.fixture(scope="module")
def piece_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library(spark, piece_file):
    import sentencepiece

    plain = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    model = open(piece_file, "rb").read()
    rng = np.random.default_rng(1)
    letters = list("ab  aeiou\n\t▁ththe.,ing1é́ﬁ①中文😀\0")
    texts = ["".join(rng.choice(letters, rng.integers(0, 60))) for _ in range(3000)]
    texts += [None, "", " ", "<s> <unk>", " " * 300, "a" * 3000, "the " * 5000, "the" * 900, texts[5]]
    docs = spark.createDataFrame([(i, text, "kept", "old") for i, text in enumerate(texts)], "doc_id long, text string, pieces string, ids string")
    got = piece_bpe.decode(piece_bpe.encode(docs, model), model).collect()
    assert [r.pieces for r in got] == ["kept"] * len(texts)
    for row in got:
        ids = plain.encode(texts[row.doc_id] or "")
        assert row.ids == ids and row.decoded == plain.decode(ids)
    assert piece_bpe.encode(docs.where("false"), model).count() == 0


def test_any_ids_are_decoded_like_the_library(spark, piece_file):
    import sentencepiece

    plain = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    rng = np.random.default_rng(2)
    ids = [[*rng.integers(0, 3, 2).tolist(), *rng.integers(3, high, 8).tolist(), 2] for high in (300, 300, 32_000) for _ in range(300)]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate([*ids, [], None])], "i int, ids array<int>")
    got = {r.i: r.decoded for r in piece_bpe.decode(rows, open(piece_file, "rb").read()).collect()}
    assert [got[i] for i in range(len(ids))] == [plain.decode(x) for x in ids]
    assert got[len(ids)] == "" and got[len(ids) + 1] is None
