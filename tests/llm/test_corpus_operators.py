"""Corpus operators on small made-up rows, each compared with a plain version of the same job."""

import hashlib
import math
import os
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.llm import (
    byte_bpe, decontamination, golay, language_id, license_scan, lm_scoring, quality, secret_scan, simhash, token_blocks, warc,
)
from cohortkit.llm.components import connected_components
from cohortkit.llm.pieces import PATTERN
from cohortkit.workspace import run_dir

#: Made-up texts: nulls, empty and blank ones, repeats, near copies, long words and odd white space.
LONG = " ".join(f"word{i % 97} and{i % 89}" for i in range(3000))
TEXTS = [
    (1, "The cat sat on the mat and the dog sat on the log near the old house.", "en"),
    (2, "The cat sat on the mat and the dog sat on the log near the old house.", "en"),
    (2, "The cat sat on the mat and the dog sat on the log near the old house.", "en"),
    (3, None, "en"), (4, "", None), (5, " \t\n ", "en"), (None, "no id here, but words", None),
    (6, "Le chat est sur la table et le chien est dans la maison avec les enfants.", "fr"),
    (7, "a b c d e a b c d e\nsame line\nsame line\n\n#$% &|<>", "en"),
    (8, "x" * 3000 + " café　中文 1² it's", "en"), (9, LONG, "en"), (10, "12 34", "en"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, lang, "kept", 1) for i, text, lang in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, label string, n long")


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def test_license_phrases_and_notices(spark, docs, none):
    rows = [
        ("Licensed under CC-BY. All  rights reserved, ALL RIGHTS RESERVED", "cc-by,reserved", 3, 2, 7),
        ("covered by the GNU Genral Publc License", "gpl", 0, None, None),
        ("nothing to see", "", 0, None, None), (None, "", 0, None, None), ("public license general", "", 0, None, None),
    ]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "text string, want string, n long, a long, b long"))
    for row in found.collect():
        assert (",".join(row.license.labels), row.license.n_phrases, row.license.first_word, row.license.last_word) == tuple(row)[1:5]
    assert license_scan.scan_licenses(none).count() == 0
    assert license_scan.scan_licenses(docs).count() == len(TEXTS)


def test_seeds_find_every_notice_that_a_full_scan_finds():
    finder, rng = license_scan.NoticeFinder(), np.random.default_rng(3)
    for _ in range(150):
        notice = finder.notices[rng.integers(len(finder.notices))]
        text = list(notice.text)
        for _ in range(notice.max_edits):
            text[rng.integers(len(text))] = str(rng.choice(["", "q", "zz"])) if rng.random() < 0.5 else "y"
        text = "some words before " + "".join(text) + " and after"
        full = {n.label for n, p in zip(finder.notices, finder.patterns) if p.search(text)}
        assert {finder.notices[i].label for _, _, i, _ in finder.find(text)} == full


def test_languages(spark, docs, none):
    model = language_id.train(docs.where("doc_id < 7"))
    unseen = spark.createDataFrame([("the dogs and cats",), ("les chiens et les chats",), ("123",), (None,)], "text string")
    got = [row.language.lang for row in language_id.predict_languages(unseen, model).collect()]
    assert got == ["en", "fr", language_id.UNKNOWN, language_id.UNKNOWN]
    empty = language_id.train(none)
    assert {r.language.lang for r in language_id.predict_languages(docs, empty).collect()} == {language_id.UNKNOWN}


def test_a_small_language_is_learned_in_a_large_corpus(spark):
    large = spark.range(20_000).select(F.concat(F.lit("the dog and the cat sat near house "), F.col("id").cast("string")).alias("text"), F.lit("en").alias("lang"))
    small = spark.range(40).select(F.lit("koira ja kissa istuivat talon luona").alias("text"), F.lit("fi").alias("lang"))
    model = language_id.train(large.union(small), max_documents=200, max_words=10, max_grams=60)
    unseen = spark.createDataFrame([("kissa ja koira",), ("the cat and dog",)], "text string")
    assert [row.language.lang for row in language_id.predict_languages(unseen, model).collect()] == ["fi", "en"]


def test_hundreds_of_languages_are_all_learned(spark):
    """Made-up languages: each has its own words and shares one with all others."""
    rng = np.random.default_rng(3)
    letters = np.array(list("abcdefghijklmnopqrstuvwxyz"))
    words = {f"x{i}": ["".join(rng.choice(letters, 7)) for _ in range(12)] for i in range(300)}
    rows = [(" ".join(["common", *rng.choice(own, 6)]), name) for name, own in words.items() for _ in range(4)]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"), max_words=13, max_grams=200)
    predict = model.predictor()
    assert len(model.languages) == 300
    assert all(predict(f"common {own[0]} {own[1]} {own[2]} {own[3]}")[0] == name for name, own in words.items())


def test_archives_round_trip(spark):
    big, other = "p" * 1200, "é\r\n\r\nWARC/1.1\r\n" * 90
    rows = [(1, "u1", big), (5, "u5", big), (5, "u5", big), (5, "u6", big), (None, "x\r\ny", big), (2, None, other), (3, "s", "short"), (4, "s", "short"), (6, "e", None)]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, digest int")
    folder = run_dir(spark, "test-warc")
    warc.write_archives(pages, folder)
    got = Counter((r.page_id, r.record_type, r.payload_bytes, r.payload_digest, r.refers_to) for r in warc.read_archives(spark, folder).collect())
    sha = lambda x: hashlib.sha1((x or "").encode()).hexdigest()
    want = Counter({(1, "revisit", 1200, sha(big), 5): 1, (5, "revisit", 1200, sha(big), 5): 2, (5, "response", 1200, sha(big), None): 1, (None, "revisit", 1200, sha(big), 5): 1})
    want.update((i, "response", len((x or "").encode()), sha(x), None) for i, _, x in rows[5:])
    assert got == want
    folder = run_dir(spark, "test-warc")
    warc.write_archives(pages.where("false"), folder)
    assert warc.read_archives(spark, folder).count() == 0


def plain_quality(text):
    text = text or ""
    words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), sum(c in quality.SYMBOLS for c in text), len(lines), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_and_empty_labels(spark, docs, none):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    got = quality.judge(docs, labels).collect()
    assert Counter((r.doc_id, *r.quality) for r in got) == Counter((i, *plain_quality(text)) for i, text, _ in TEXTS)
    assert all(r.kept != r.base_failed for r in got)
    assert quality.judge(none, labels).count() == 0


def test_cutoffs_are_certified(spark):
    good = spark.range(4000).select(
        F.lit("en").alias("lang"),
        F.struct(F.lit(100).alias("n_words"), F.when(F.col("id") < 10, 2000).otherwise(500).alias("word_chars"), F.lit(0).alias("n_symbols"),
                 F.lit(10).alias("n_lines"), F.lit(0).alias("n_dup_lines"), F.lit(0).alias("n_repeat_words")).alias("quality"),
    )
    row = quality.certified_cutoffs(good, "lang").first()
    assert (row.symbols, row.word_length) == (0.02, 6.0)
    # Without a rejection 59 documents certify a step of a single stratum, 58 don't: 0.95 ** 59 < 0.05.
    clean = good.where("quality.word_chars = 500")
    assert quality.certified_cutoffs(clean.limit(58), "lang").count() == 0
    assert quality.certified_cutoffs(clean.limit(59), "lang").first().steps == len(quality.LADDER)
    tail = spark.createDataFrame([(3, 900), (0, 600), (50, 9000)], "k long, n long").select("k", "n", quality.binomial_tail(F.col("k"), F.col("n"), 0.0125).alias("p"))
    for r in tail.collect():
        exact = sum(math.comb(r.n, i) * 0.0125**i * 0.9875 ** (r.n - i) for i in range(r.k + 1))
        assert math.isclose(r.p, exact, rel_tol=1e-6)


def test_few_good_documents_are_lost_whatever_the_holdout(spark):
    """Of 400 strata whose rules reject 8 % of good documents from the fourth step on, hardly any gets that step."""
    good = spark.range(400 * 200).select(
        (F.col("id") % 400).alias("stratum"),
        F.struct(F.lit(100).alias("n_words"), F.lit(500).alias("word_chars"), F.lit(0).alias("n_symbols"), F.lit(100).alias("n_lines"),
                 F.lit(0).alias("n_dup_lines"), F.when(F.rand(5) < 0.08, 12).otherwise(0).alias("n_repeat_words")).alias("quality"),
    )
    steps = Counter(r.steps for r in quality.certified_cutoffs(good, "stratum").collect())
    assert steps[3] >= 399 and sum(steps.values()) == 400


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_blocks(spark, docs, none):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    rng = np.random.default_rng(0)
    for n, high in ((1, 5), (4096, 60_000), (100, 2**32 - 1), (4096, 1)):
        ids = rng.integers(0, high, n, dtype=np.uint64).astype("<u4")
        ids[rng.integers(0, n, 2)] = 2**32 - 1
        assert (token_blocks.unpack_block(memoryview(token_blocks.pack_block(ids) + b"more")) == ids).all()
    folder = run_dir(spark, "test-tokens")
    token_blocks.write_token_blocks(docs, folder, tokenizer("byte_bpe_50k.json"), 2)
    got = sorted(token_blocks.read_documents(spark, folder).collect(), key=lambda r: r.start)
    ids = [(i, np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")) for i, text, _ in TEXTS]
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == Counter((i, len(x), zlib.crc32(x)) for i, x in ids)
    assert [r.doc_id for r in got] == sorted((i for i, *_ in TEXTS), key=lambda i: i or -1)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]
    folder = run_dir(spark, "test-tokens")
    token_blocks.write_token_blocks(none, folder, tokenizer("byte_bpe_50k.json"), 2)
    assert token_blocks.read_documents(spark, folder).count() == 0


def test_words_of_all_bytes_get_the_ids_of_the_library():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    texts = ["", "".join(map(chr, range(0x3000))), " ".join(map(chr, [*range(0x3000, 0xD800, 7), *range(0x10000, 0x110000, 999)]))]
    got = token_blocks.text_encoder(tokenizer("byte_bpe_50k.json")).encode(texts)
    assert [np.frombuffer(x, dtype="<u4").tolist() for x in got] == [plain.encode(x, add_special_tokens=False).ids for x in texts]


def test_byte_bpe_equals_the_library(docs, none):
    import tiktoken

    ranks = byte_bpe.read_ranks(tokenizer("byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).withColumn("packed", byte_bpe.packed(F.col("ids"), ranks)).collect()
    assert len(got) == len(TEXTS)
    for row in got:
        assert row.ids == plain.encode_ordinary(row.text or "") == np.frombuffer(row.packed, dtype="<u4").tolist()
        assert row.decoded == (row.text or "").encode()
    assert byte_bpe.encode(none, ranks).count() == 0
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(list("ab é'st1² \n\t\x1c\x85　!,<|"), rng.integers(1, 90))) for _ in range(1500)]
    for text, ids in zip(texts, byte_bpe.text_encoder(ranks).encode(texts)):
        assert np.frombuffer(ids, dtype="<u4").tolist() == plain.encode_ordinary(text)


def test_passages_with_edits(spark, docs, none):
    rng = np.random.default_rng(2)
    words = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(400)]
    passage = " ".join(words[:40])
    edited = passage[:50] + "X" + passage[51:100] + passage[102:]
    items = spark.createDataFrame([(7, passage), (8, passage.upper()), (9, "short"), (10, None)], "item_id long, text string")
    rows = [(1, " ".join(words[50:90]) + "\n" + edited + "! " + words[90]), (2, " ".join(words[50:])), (3, passage), (4, None), (5, passage[:120])]
    found = decontamination.find_passages(spark.createDataFrame(rows, "doc_id long, text string"), items, block_chars=100)
    assert {(r.doc_id, r.leak.item, r.leak.edits) for r in found.collect()} == {(1, 7, 3), (1, 8, 3), (3, 7, 0), (3, 8, 0)}
    assert found.where("doc_id = 1").first().leak.start == 40
    clean = decontamination.drop_contaminated(spark.createDataFrame(rows, "doc_id long, text string"), items)
    assert {r.doc_id for r in clean.collect()} == {2, 4, 5}
    assert decontamination.find_passages(docs, items.where("false")).count() == 0
    assert decontamination.find_passages(none, items).count() == 0


def least_edits(passage, text):
    """Fewest edits that turn ``passage`` into any part of ``text``, by the full table."""
    costs = [0] * (len(text) + 1)
    for i, letter in enumerate(passage, 1):
        above, costs = costs, [i]
        for j, other in enumerate(text, 1):
            costs.append(min(above[j] + 1, costs[-1] + 1, above[j - 1] + (letter != other)))
    return min(costs)


def test_passages_with_edits_anywhere_equal_a_full_search():
    rng = np.random.default_rng(9)
    words = lambda n: " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n)).encode()
    for _ in range(150):
        passage = words(10)
        copy = bytearray(passage)
        for _ in range(rng.integers(0, 5)):
            at = int(rng.choice([0, len(copy) - 1, rng.integers(len(copy))]))
            copy[at : at + 1] = [b"", b"x", bytes(copy[at : at + 1]) + b"y"][rng.integers(3)]
        before, after = (words(5) if rng.random() < 0.5 else b"" for _ in range(2))
        text = before + bytes(copy) + after
        index, edits = decontamination.PassageIndex([(1, passage)], 0.05), least_edits(passage, text)
        found = index.find(text)
        assert [f[3] for f in found] == ([edits] if edits <= index.edits[0] else []), (passage, text)


def test_short_passages_and_clashing_columns(spark):
    items = spark.createDataFrame([(1, "Tiny one"), (2, "the")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "A tiny  one, then tiny ones.", "x", 1), (2, "other", "y", 2)], "doc_id long, text string, leak string, found int")
    got = decontamination.find_passages(docs, items).collect()
    assert [(r.doc_id, r.found, *r.leak) for r in got] == [(1, 1, 1, 1, 3, 0)]


def test_a_passage_many_times_in_one_text_takes_time_in_proportion():
    passage = " ".join(f"w{i * 7919 % 100}x" for i in range(20)).encode()
    index = decontamination.PassageIndex([(1, passage)], 0.05)
    seconds = []
    for copies in (1000, 4000):
        text, start = b" ".join([passage] * copies), time.process_time()
        assert len(index.find(text)) == copies
        seconds.append(time.process_time() - start)
    assert seconds[1] < 8 * seconds[0]


def test_many_finds_in_one_text_take_time_in_proportion():
    # Made-up checksums and notices.
    finder = license_scan.NoticeFinder()
    scans = [
        (lambda text: license_scan._scan(text, finder), lambda i: "this is under the gnu genral public licence "),
        (lambda text: secret_scan.random_candidates(text, secret_scan.known_secrets(text)), lambda i: hashlib.sha256(str(i).encode()).hexdigest() + "  file\n"),
    ]
    for scan, line in scans:
        seconds = []
        for n in (4000, 16000):
            text, start = "".join(map(line, range(n))), time.process_time()
            scan(text)
            seconds.append(time.process_time() - start)
        assert seconds[1] < 8 * seconds[0]


def test_near_words_share_a_codeword():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 23, 3000)
    near = words ^ (1 << rng.integers(0, 23, 3000)) ^ (1 << rng.integers(0, 23, 3000))
    keys = [defaultdict(set), defaultdict(set)]
    for found, of in zip(keys, (words, near)):
        for i, codeword in zip(*golay.near_codewords(of)):
            found[i].add(codeword)
    assert all(keys[0][i] & keys[1][i] for i in range(3000))


def plain_roots(prints, max_bits):
    root = {p: p for p in prints}
    def top(p):
        while root[p] != p:
            p = root[p]
        return p
    for a in prints:
        for b in prints:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits:
                root[max(top(a), top(b))] = min(top(a), top(b))
    return {p: top(p) for p in prints}


@pytest.mark.parametrize("max_bits", [1, 2])
def test_fingerprint_links_in_crowded_and_empty_neighbourhoods(spark, max_bits):
    rng = np.random.default_rng(4)
    signed = lambda x: int(np.uint64(x).astype(np.int64))
    prints = {signed(x) for x in rng.integers(0, 2**64, 40, dtype=np.uint64)}
    centre = int(rng.integers(0, 2**63))
    for _ in range(150):  # many fingerprints around one, some of them linked only through others
        prints.add(signed(centre ^ sum(1 << int(b) for b in set(rng.integers(0, 64, rng.integers(1, 4))))))
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), max_bits)
    got = {r.node: r.root for r in connected_components(links).collect()}
    want = {p: root for p, root in plain_roots(prints, max_bits).items() if p != root}
    assert got == want


def test_near_duplicates_keep_every_row(docs, none):
    rows = simhash.near_duplicates(docs).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, *_ in TEXTS)
    component = {r.doc_id: r.component for r in rows}
    assert component[2] == 1 and component[4] == component[5] == 3 and component[None] is None
    kept = simhash.keep_one_of_each(docs).collect()
    assert len(kept) == len(set(component.values())) and kept[0].asDict().keys() == docs.first().asDict().keys()
    assert simhash.near_duplicates(none).count() == 0


def test_secrets(spark, docs, none):
    # Made-up credentials.
    key, blob = "AKIA" + "Q7" * 8, "q8Zt3LmP0xVb7RfK2sWd9HcY5nGj1TaE4uXo6iQr"
    rows = [(1, f'token = "{"ab12" * 10}" {key}'), (2, f"x {blob} y"), (3, "password: short"), (4, None), (5, "0123456789abcdefghijklmnopqrstuv")]
    rows += [(i, "plain words") for i in range(10, 20)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in secret_scan.scan_secrets(table).select("*", secret_scan.span_list(F.col("secrets.spans")).alias("list")).collect()}
    assert got[1].list == "assign:0:49,hex:9:49,access:51:71"
    assert got[2].list == "random:2:42"
    assert all(got[i].list == "" for i in (3, 4, 5, 10))
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(table).collect()}
    assert masked[1] == '[secret]" [secret]' and masked[2] == "x [secret] y" and masked[4] is None and masked[10] == "plain words"
    assert secret_scan.scan_secrets(none).count() == 0 and secret_scan.scan_secrets(docs).count() == len(TEXTS)


def test_random_keys_of_each_encoding_among_identifiers(spark):
    # Made-up keys and identifiers.
    rng = np.random.default_rng(6)
    base32, base64 = secret_scan.ALPHABETS[2], secret_scan.ALPHABETS[5]
    forms = [("0123456789ABCDEF", 20), ("0123456789ABCDEF", 64), ("0123456789abcdef", 24), (base32, 26), (base32, 52), (base64, 24), (base64, 43)]
    keys = ["".join(rng.choice(list(symbols), n)) for symbols, n in forms for _ in range(20)]
    words = "account buffer customer delivery encoding fecha gateway handler invoice journal kunde largeur message network order".split()
    plain = []
    for i in range(3000):
        a, b, c = rng.choice(words, 3)
        plain.append([f"{a}_{b}_{c}_{i:04}", f"{a}{b.title()}{c.title()}{i:04}", f"{a}-{b}-2024-01-{i:04}", f"{a}/{b}{i % 7}/{c}".upper() + "/V2", f"a{10**19 + i * 7919}"][i % 5])
    rows = [(value, value in keys) for value in keys + plain]
    found = secret_scan.scan_secrets(spark.createDataFrame([(f"see {v} here", v, k) for v, k in rows], "text string, value string, is_key boolean"))
    got = Counter((r.is_key, r.secrets.spans != []) for r in found.collect())
    assert got[True, True] >= 0.95 * len(keys)
    assert got[False, True] <= 0.05 * len(keys)


def test_text_scores(docs, none):
    training = docs.withColumn("training", F.col("doc_id") % 2 == 1)
    got = lm_scoring.score(training, "training").collect()
    words = lambda text: [*(text or "").encode().lower().split(), b""]
    counts = Counter(w for i, text, _ in TEXTS if i and i % 2 for w in words(text))
    n, v = sum(counts.values()), len(counts)
    want = {i: sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words(text)) for i, text, _ in TEXTS}
    assert len(got) == len(TEXTS)
    for row in got:
        assert math.isclose(row.lm.base_score, want[row.doc_id], rel_tol=1e-9) and row.lm.train_tokens == n and row.lm.score < 0
    assert lm_scoring.score(docs.withColumn("training", F.lit(False)), "training").count() == len(TEXTS)
    assert lm_scoring.score(none.withColumn("training", F.lit(True)), "training").count() == 0


def test_model_probabilities_add_up():
    rng = np.random.default_rng(0)
    words = np.arange(100, dtype=np.int64)
    vocabulary = lm_scoring.Vocabulary.of(words, words % 7, rng.integers(1, 90, 100).astype(float), rng.random(8) + 0.1)
    weights, before = rng.normal(size=1 << 12).astype(np.float32), np.array([3, 5])
    total = 0.0
    for leaf in range(108):
        contexts = lm_scoring.features(np.append(before, leaf), np.array([0]))
        total += math.exp(lm_scoring.log_probabilities(weights, vocabulary, np.array([3, 5, leaf]), contexts)[2])
    assert math.isclose(total, 1, rel_tol=1e-4)


def test_context_tells_the_next_word_in_a_large_vocabulary(spark):
    rng = np.random.default_rng(8)
    pairs = [(f"left{i}", f"right{i}") for i in range(1000)]
    rows = [(" ".join(" ".join(pairs[i]) for i in rng.permutation(1000)), True, -1, False) for _ in range(150)]
    for i, (left, right) in enumerate(pairs):
        rows += [(f"{left} {right}", False, i, True), (f"{pairs[i - 1][0]} {right}", False, i, False)]
    got = lm_scoring.score(spark.createDataFrame(rows, "text string, training boolean, pair int, usual boolean"), "training").where("pair >= 0")
    score = {(r.pair, r.usual): r.lm.score for r in got.collect()}
    assert sum(score[i, True] > score[i, False] + 0.5 for i in range(1000)) > 900
