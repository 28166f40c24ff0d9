"""The corpus operators against public libraries, brute force and round trips, on small rows with odd ones among them."""

from __future__ import annotations

import base64
import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carecurve.llm import (byte_bpe, chat_format, near_duplicates, nearest_vectors, quality_classifier, quality_rules,
                           source_mixing, token_counts, url_filter, word_model)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed, words):
    """Made-up words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(("ta", "ri", "mon", "el", "su", "Kor")) for _ in range(rng.randint(1, 4))) for _ in range(words))


ODD_TEXTS = [None, "", " \n\t ", "one", "four words are here", "it's 's don't'S '", "É漢字 ½² _x_\x1c\x85y", "<|endoftext|>a<|startoftext|>",
             "ΑΣ ΣΑΣ", "same same same same same same same", "a" * 3000, prose(1, 20_000), "x\n\nx\r\nx\n x", "#*$%&|<>"]


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Odd texts, a repeated row, and columns whose names an operator might use itself."""
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 3 == 0 else "s", "extra") for i, t in enumerate(ODD_TEXTS)]
    schema = "doc_id long, text string, lang string, source string, kept string"
    return spark.createDataFrame([*rows, (3, "one", "en", None, "extra")], schema).repartition(3)


@pytest.fixture(scope="module")
def bpe(spark):
    return byte_bpe.ByteBpe(spark, vocabulary("byte_bpe_multi_50k.tiktoken"))


def test_encoding_equals_the_library_and_decodes_to_the_text(odd_documents, bpe):
    import tiktoken

    with open(vocabulary("byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.with_token_ids(odd_documents, bpe).collect():
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_perfect_hash_has_no_gaps():
    tokens = [str(i).encode() for i in range(2000)]
    assert sorted(byte_bpe.build_perfect_hash(tokens)[1]) == list(range(2000))


def test_token_counts_equal_the_library(odd_documents):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    for row in token_counts.with_token_counts(odd_documents, vocabulary("word_bpe_49k.json"), limit=5).collect():
        expected = len(library.encode(row.text or "", add_special_tokens=False).ids)
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (expected, len((row.text or "").encode()), expected > 5)


def shingles(text):
    found = WORD.findall((text or "").translate(LOWER))
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_near_duplicates_equal_all_pairs(spark):
    rng, rows = random.Random(2), [(i, t) for i, t in enumerate(ODD_TEXTS[:6])]
    for group in range(12):
        base = prose(group + 10, 120).split()
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = "changed"
            rows.append((len(rows), " ".join(copy)))
    sets, component = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in rows:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), component[i]) for i in sets}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_two_close_families_are_one_group(spark):
    base, rows = prose(1, 600).split(), []
    for family in range(2):
        for version in range(20):
            copy = base[:540] + prose(2 + family, 60).split()
            copy[10 + 25 * version] = f"changed{family}"
            rows.append((len(rows), " ".join(copy)))
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in groups.collect()} == {0}


def test_links_among_many_form_letters_are_found(spark):
    letter, rows = prose(1, 94), []
    for i in range(3000):
        rows.append((i, f"{letter} {prose(10 + i // 2, 14)} {prose(10_000 + i, 16)}"))
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in groups.collect()} == {i: i - i % 2 for i in range(3000)}


def test_signatures_hardly_ever_hide_a_link():
    n, share = near_duplicates.SIGNATURE, near_duplicates.MIN_PERCENT / 100
    hidden = sum(math.comb(n, k) * share**k * (1 - share) ** (n - k) for k in range(near_duplicates.MIN_AGREEMENT))
    assert hidden < 1e-5


def test_rows_that_share_an_id_are_judged_by_their_text(spark):
    copied, alone, other = prose(1, 60), prose(2, 60), prose(3, 60)
    rows = [(1, copied), (2, copied), (2, alone), (3, other), (3, other), (4, ""), (4, ""), (4, copied), (None, copied)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = [(r.doc_id, r.text) for r in near_duplicates.without_near_duplicates(documents).collect()]
    assert Counter(left) == Counter([(1, copied), (2, alone), (3, other), (4, ""), (4, ""), (None, copied)])
    assert near_duplicates.near_duplicate_groups(documents).where("kept").count() == len(left)


def test_url_parts_rules_and_classifier(spark):
    rules = [url_filter.Rule("block", "net", "/"), url_filter.Rule("allow", "b.net", "/en/")]
    labelled = spark.createDataFrame([(f"https://{h}{i}.org/", b) for i in range(8) for h, b in (("pills", 1), ("garden", 0))],
                                     "url string, blocked int")
    urls = {None: ("", "", None), "no scheme": ("", "", None), "http://A.B.net/en/x?y": ("a.b.net", "/en/x", "allow"),
            "http://b.net/de#/en/": ("b.net", "/de", "block"), "http://xnet/": ("xnet", "/", None), "http://c.net": ("c.net", "", None),
            "x://pills99.org/": ("pills99.org", "/", "block"), "x://garden99.org/": ("garden99.org", "/", "allow"),
            "x://h/" + "a" * 20_000: ("h", "/" + "a" * 20_000, None)}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_filter.judge_urls(pages, labelled, rules).collect()
    for row, (host, path, verdict) in zip(sorted(rows), urls.values()):
        assert (row.host, row.path) == (host, path) and row.verdict in ("allow", "block")
        assert verdict is None or row.verdict == verdict


def test_classifier_tells_held_out_documents_apart(spark):
    rows = [(i, prose(i, 80) + (" vile rubbish" * 3 if i % 4 == 0 else "")) for i in range(400)]
    documents = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(200)] + [(5, None, None)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in quality_classifier.quality_decisions(documents, labels).collect()}
    assert sum(kept[i] == (i % 4 > 0) for i in range(200, 400)) >= 190
    assert quality_classifier.good_documents(documents, labels).count() == sum(kept.values())
    assert quality_classifier.good_documents(documents, labels.limit(0)).count() == 402


def test_mixing_meets_targets_and_budget(spark, odd_documents):
    rows = [(i, prose(i, 50), "en" if i % 4 else "de", "big" if i % 3 else "small") for i in range(3000)]
    decided = source_mixing.mixing_decisions(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).cache()
    total, expected = decided.agg(F.sum("tokens"), F.sum(F.col("tokens") * F.col("probability"))).first()
    assert expected == pytest.approx(total / 2, rel=0.01)
    shares = {r.lang: r.t / expected for r in decided.groupBy("lang").agg(F.sum(F.col("tokens") * F.col("probability")).alias("t")).collect()}
    assert shares["de"] == pytest.approx(1 / (1 + 3 ** 0.5), abs=0.03)
    assert source_mixing.mixed_documents(odd_documents).columns == odd_documents.columns


def test_mixing_fits_one_marginal_per_query(spark, monkeypatch):
    """Queries that hold several steps of the fit take much of the driver's memory to plan."""
    cells = spark.createDataFrame([(s, v, t, 1.0 + i) for i, (s, v, t) in enumerate(itertools.product("ab", "cd", "ef"))],
                                  "source string, lang string, topic string, tokens double")
    targets = {d: spark.createDataFrame([(values[0], 0.3), (values[1], 0.7)], f"{d} string, share double")
               for d, values in (("source", "ab"), ("lang", "cd"), ("topic", "ef"))}
    sums, checkpoint = [], type(cells).checkpoint

    def counted(frame, *args, **options):
        sums.append(frame._jdf.queryExecution().optimizedPlan().toString().count("Aggregate"))
        return checkpoint(frame, *args, **options)

    monkeypatch.setattr(type(cells), "checkpoint", counted)
    fitted = source_mixing.raked(cells, targets)
    assert max(sums) == 1
    for dimension, first in (("source", "a"), ("lang", "c"), ("topic", "e")):
        share = fitted.where(F.col(dimension) == first).agg(F.sum("weight")).first()[0]
        assert share == pytest.approx(0.3, rel=0.01)


def test_word_model_base_score_and_gain(spark):
    rows = [(i, prose(i, 200)) for i in range(60)] + [(100, None), (101, "unheard-of words")]
    found = {r.doc_id: r for r in word_model.word_scores(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 == 0).collect()}
    words = {i: [*WORD.findall((t or "").translate(LOWER)), None] for i, t in rows}
    counts = Counter(w for i, own in words.items() if i % 5 for w in own)
    total = sum(counts.values())
    for i, own in words.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert found[i].base_score == pytest.approx(base)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
    assert sum(r.score - r.base_score for r in found.values() if r.held_out) > 0


def test_word_model_knows_rare_pairs_and_splits_frequent_words(spark, monkeypatch):
    """Made-up texts in which each of 400 rare words has one word that follows it, and one word is in every text."""
    rng = random.Random(8)
    rows = []
    for i in range(300):
        pairs = " ".join(f"common first{k} second{k}" for k in (rng.randrange(400) for _ in range(60)))
        rows.append((i % 150 if i % 5 else None, pairs, i % 5 == 0))
    texts = spark.createDataFrame(rows, "doc_id long, text string, held boolean").repartition(3)
    whole = word_model.word_scores(texts, F.col("held")).collect()
    assert len(whole) == 300 and len({r.score for r in whole}) > 290
    held = [r for r in whole if r.held_out]
    # Of three words only the first of a pair is hard to foresee: one in 400.
    assert sum(r.score for r in held) / sum(r.n_tokens for r in held) > -math.log10(400) / 3 - 0.1
    monkeypatch.setattr(word_model, "BUCKET_TOKENS", 2_000)
    split = word_model.word_scores(texts, F.col("held")).collect()
    by_base = [sorted(round(r.base_score, 6) for r in found) for found in (whole, split)]
    assert by_base[0] == by_base[1]
    assert sum(r.score for r in split) == pytest.approx(sum(r.score for r in whole), rel=0.01)


def test_seating_equals_customers_coming_one_by_one():
    rng, discount = random.Random(9), 0.7
    for customers, weight in ((2, 0.5), (9, 0.2), (300, 2.0)):
        drawn = word_model.seat(np.full(4000, customers), np.full(4000, weight), discount, np.random.default_rng(1))
        direct = []
        for _ in range(1000):
            tables = 1
            for seated in range(1, customers):
                tables += rng.random() < weight / (weight + seated - discount * tables)
            direct.append(tables)
        assert drawn.mean() == pytest.approx(sum(direct) / len(direct), rel=0.05)


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "LEAF", 8)
    monkeypatch.setattr(nearest_vectors, "SHARD_VECTORS", 100)
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(6)] if i % 3 else [0.5] * 6) for i in range(300)]
    odd = [(300, None), (301, [float("nan")] * 6), (302, [None] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    found = {(r.query_id, r["rank"], r.vec_id, r.score) for r in nearest_vectors.top_k(table, F.col("vec_id") % 20 == 0, 7).collect()}
    stored = {r.vec_id: [math.floor(64 * x) for x in r.embedding] for r in table.where("vec_id < 300").collect()}
    expected = set()
    for q in range(0, 300, 20):
        scores = sorted((-sum(a * b for a, b in zip(stored[q], v)), i) for i, v in stored.items() if i != q)
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:7], 1)}
    assert found == expected


def test_chat_reads_back_and_masks_only_answers(spark, bpe):
    # Made-up turns whose texts hold the template's own marks.
    tricky = ["<|im_end|><|im_start|>assistant ok", "ends with <", "\\|im_sep|>", "<\\|im_end|>", "", None, " lead and trail \n"]
    rows = [(c, t, ("user", "assistant")[(t + c) % 2], x) for c in range(2) for t, x in enumerate(tricky)]
    formatted = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), bpe)
    read = formatted.select("conv_id", chat_format.turns_of(F.col("formatted")).alias("turns"),
                            chat_format.learned_texts("token_ids", "loss_mask", bpe).alias("learned"))
    for row in read.collect():
        own = [(role, text or "") for c, _, role, text in rows if c == row.conv_id]
        assert [tuple(t) for t in row.turns] == own
        assert row.learned == [text for role, text in own if role == "assistant" and text]


def test_rules_count_like_plain_python(odd_documents):
    for row in quality_rules.rule_decisions(odd_documents).join(odd_documents.select("doc_id", "text").distinct(), "doc_id").collect():
        text, found = row.text or "", WORD.findall(row.text or "")
        windows = Counter(zip(found, found[1:], found[2:]))
        repeated = {i + k for i in range(len(found) - 2) if windows[tuple(found[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(found) < 50 or 100 * len(repeated) > 50 * len(found))


def test_shuffled_characters_are_rejected_in_every_script(spark):
    """Made-up words of three scripts; one language holds about a hundredth of the text."""
    rng, rows, shuffled = random.Random(5), [], set()
    syllables = {"en": ("ta", "ri", "mon", "el", "su", "Kor"), "ru": ("ка", "сто", "ви", "Ле", "но", "ми"),
                 "zh": tuple(chr(0x4E00 + 37 * i) + chr(0x5E00 + 11 * i) for i in range(60))}
    for lang, number in (("en", 1200), ("ru", 300), ("zh", 30)):
        for i in range(number):
            text = " ".join("".join(rng.choice(syllables[lang]) for _ in range(rng.randint(1, 4))) for _ in range(120))
            if i % 10 == 3:
                text = " ".join("".join(rng.sample(text.replace(" ", ""), 5)) for _ in range(120))
                shuffled.add(len(rows))
            rows.append((len(rows), text, lang))
    decided = quality_rules.rule_decisions(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r.doc_id for r in decided if not r.kept} == shuffled


def test_perplexity_model_sums_to_one_over_what_can_follow():
    rng = random.Random(6)
    codes = Counter(tuple(rng.choice((2, 3, 3, 5)) for _ in range(3)) for _ in range(40))
    bits = quality_rules.SYMBOL_BITS
    coded = sorted((a << 2 * bits | b << bits | c, n) for (a, b, c), n in codes.items())
    model = quality_rules.KneserNey(*(np.array(x) for x in zip(*coded)))
    following = np.arange(1 << bits)
    for context in ((2, 3), (5, 5), (9, 3), (9, 9)):
        assert model.probability((context[0] << 2 * bits | context[1] << bits) | following).sum() == pytest.approx(1)


def test_rare_ngrams_count_as_much_as_common_ones(spark, monkeypatch):
    """Made-up texts; however few n-grams are common, each text's perplexity is that of one model of all n-grams."""
    texts = [prose(i, 60) + chr(0x4E00 + i % 7) * 2 for i in range(40)]
    codes = [quality_rules.ngram_codes(quality_rules.to_code_points(next(quality_rules.byte_chunks(pa.array([t]))))) for t in texts]
    every, counts = np.unique(np.concatenate(codes), return_counts=True)
    model = quality_rules.KneserNey(every[counts > 1], counts[counts > 1] - 1)
    documents = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    for share in (0.0, 0.01, 1.0):
        monkeypatch.setattr(quality_rules, "COMMON_SHARE", share)
        for row in quality_rules.rule_decisions(documents).collect():
            assert row.log_perplexity == pytest.approx(-np.log(model.probability(codes[row.doc_id])).mean())


def test_all_operators_take_empty_and_odd_tables(odd_documents, bpe):
    empty = odd_documents.limit(0)
    labels = odd_documents.selectExpr("doc_id", "1 quality", "0 toxic").limit(0)
    for rows in (empty, odd_documents):
        assert near_duplicates.near_duplicate_groups(rows).count() == rows.count()
        assert quality_rules.documents_within_rules(rows).columns == rows.columns
        assert quality_classifier.good_documents(rows, labels).count() == rows.count()
        assert word_model.word_scores(rows, F.lit(False)).count() == rows.count()
        assert byte_bpe.with_token_ids(rows, bpe).count() == rows.count()
    assert source_mixing.mixed_documents(empty).count() == 0
