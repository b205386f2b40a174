"""The corpus operators against brute force, round trips and held-out accuracy.

All texts are made up for the tests, personal data and secrets included.
"""

import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from anchorage.llm import (
    decontamination, licenses, minhash, packing, personal_data, piece_counts, quality_classifier, quality_rules,
    token_store, tokens, toxicity,
)
from anchorage.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, words string"  # `words` is also the name of a column inside the operators
LONG = " ".join(f"w{i % 977}x{i}" for i in range(30_000))
ODD = [(1, None, None, None), (2, "", "en", "a"), (3, " \n\t ", "en", "a"), (4, "one", "en", None), (4, "one", "en", None),
       (None, "two words", "de", "b"), (5, LONG, "en", "c"), (6, "é 一 \x00  x", "fr", "d")]
WORDS = [a + b for a in ("an", "the", "re", "ou", "ti", "st", "en") for b in ("da", "lo", "mi", "ra", "ku", "fe", "so", "ble")]


def prose(rnd, n):
    return " ".join(rnd.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(4, 1, 0), (4, 1, 0), (5, None, 1), (None, 0, 1)], "doc_id long, quality int, toxic int")


def test_every_operator_handles_odd_and_empty_tables(spark, odd, empty, labels, tmp_path):
    bench = spark.createDataFrame([(1, "a b c d e f g h"), (2, None), (3, "short"), (None, "x y z w v u")], "item_id long, text string")
    rows = {
        "verdicts": lambda d: quality_rules.quality_verdicts(d, labels),
        "scores": lambda d: quality_classifier.quality_scores(d, labels),
        "toxic": lambda d: toxicity.toxicity_scores(d, labels),
        "licences": licenses.license_scan,
        "duplicates": minhash.near_duplicates,
        "personal": personal_data.personal_data,
        "masked": personal_data.masked,
        "pieces": lambda d: piece_counts.piece_counts(d, piece_counts.model_file()),
    }
    for name, apply in rows.items():
        assert apply(odd).count() == len(ODD), name
        assert apply(empty).count() == 0, name
    for docs in (odd, empty):
        assert decontamination.contaminated(docs, bench).count() == 0
        assert decontamination.clean_documents(docs, bench).columns == docs.columns
        assert quality_rules.keep_good(docs, labels).columns == docs.columns
        assert minhash.one_of_each(docs).columns == docs.columns
    assert minhash.one_of_each(odd).count() == len(ODD) - 1  # one of the two equal rows goes
    assert packing.packed(tokens.token_counts(empty, tokens.tokenizer_file())).count() == 0


def test_text_counts_equal_brute_force(spark):
    rnd = random.Random(1)
    texts = []
    for i in range(200):
        part = prose(rnd, rnd.randrange(1, 14))
        texts.append("\n".join(rnd.choice([part, part, prose(rnd, rnd.randrange(0, 30)), "| # $", " "]) for _ in range(rnd.randrange(1, 7))))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, body string")
    for row in quality_rules.text_counts(docs, ["doc_id", "body"]).collect():
        words = row.body.split()
        runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [line for line in row.body.split("\n") if line.strip()]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", row.body)), len(lines) - len(set(lines)), len(covered))


def test_binomial_tail_is_exact(spark):
    cases = [(k, n, p) for n in (1, 30, 1000, 20_000) for p in (0.01, 0.2) for k in (0, int(n * p / 2), int(n * p) - 1) if 0 <= k < n * p]
    for k, n, p in cases:
        got = spark.sql(f"select {quality_rules.binomial_tail(f'{k}L', f'{n}L', p)}").first()[0]
        log = [math.lgamma(n + 1) - math.lgamma(j + 1) - math.lgamma(n - j + 1) + j * math.log(p) + (n - j) * math.log1p(-p) for j in range(k + 1)]
        assert got == pytest.approx(sum(map(math.exp, log)), rel=1e-8)


def test_cutoffs_reject_junk_only_where_labels_prove_them(spark):
    rnd = random.Random(2)
    rows = [(i, prose(rnd, 40) if i % 5 else " ".join(w + "###" for w in prose(rnd, 40).split()), "en" if i < 4000 else "fr", None)
            for i in range(4100)]
    docs = spark.createDataFrame(rows, SCHEMA)
    known = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(4100)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_rules.quality_verdicts(docs, known).where("kept").collect()}
    assert kept == {i for i in range(4100) if i % 5 or i >= 4000}  # a hundred French labels prove nothing


def test_near_duplicates_equal_brute_force(spark):
    rnd = random.Random(3)
    texts = []
    for _ in range(40):
        base = prose(rnd, rnd.choice([3, 30, 80, 200])).split()
        for _ in range(rnd.randrange(1, 12)):
            copy = list(base)
            for _ in range(rnd.randrange(0, 5)):
                copy[rnd.randrange(len(copy))] = rnd.choice(WORDS)
            texts.append(" ".join(copy))
    rnd.shuffle(texts)
    sets = [{tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = minhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_estimated_similarity_is_close():
    rnd = np.random.default_rng(4)
    for share in (0.2, 0.5, 0.8, 0.95):
        both = rnd.integers(0, 2**64, 2000, np.uint64)
        n = int(2000 * share)
        a, b = both[:n + (2000 - n) // 2], np.concatenate([both[:n], both[n + (2000 - n) // 2:]])
        got = minhash.estimated_similarity(*(minhash.registers_of(x)[None] for x in (a, b)), np.array([len(a)]), np.array([len(b)]))
        assert abs(got[0] - share) < 5 * (share * (1 - share) / minhash.REGISTERS) ** 0.5


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 200)] + [(300, 300)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 200)} | {300: 300}


def test_benchmark_items_are_found_in_place(spark):
    rnd = random.Random(5)
    items = [prose(rnd, n) for n in (12, 30, 60, 120)]
    docs, expected = [], set()
    for i in range(60):
        before, item = prose(rnd, rnd.randrange(0, 50)), rnd.randrange(4)
        text = items[item].upper() if i % 3 else prose(rnd, 50)
        if i % 3 == 2 and item >= 2:  # two words of the longer items changed at their end
            text = " ".join([*text.split()[:-2], "changed", "words"])
        docs.append((i, f"{before}\n{text} {prose(rnd, 9)}"))
        if i % 3:
            expected.add((i, item, len(before.split())))
    found = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"),
                                         spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.first_word) for r in found.collect()} == expected


def test_exact_patterns_equal_regular_expressions():
    def luhn(number):
        digits = [int(c) for c in reversed(number)]
        return sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0

    def plain(text):
        digits = lambda m: re.sub("[^0-9]", "", m.group())
        rules = (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
                 ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.group().split("."))),
                 ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
                 ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15))
        return [(kind, *m.span()) for kind, rule, holds in rules for m in re.finditer(rule, text) if holds(m)]

    rnd = random.Random(6)
    for _ in range(20_000):
        text = "".join(rnd.choice("01259.@+-() a_bé") for _ in range(rnd.randrange(60)))
        assert personal_data.exact_spans(text) == plain(text)
    assert personal_data.exact_spans("9" * 200_000 + "@" * 1000 + "a" * 200_000) == []  # linear time


def test_secrets_are_learned_and_masked(spark):
    rnd = random.Random(7)
    secrets = ["".join(rnd.choice("0123456789abcdef") for _ in range(40)) for _ in range(60)]
    texts = [f'{prose(rnd, 9)} token = "{s}" {prose(rnd, 5)}' for s in secrets] + [f"{prose(rnd, 9)} abcdefghijklmnopqrst1 {prose(rnd, 3)}"] * 60
    masked = [r.text for r in personal_data.masked(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()]
    assert sum("[SECRET]" in t for t in masked) == 60 and sum("abcdefghijklmnopqrst1" in t for t in masked) == 60


def test_piece_counts_equal_the_tokenizer():
    pieces = piece_counts.vocabulary(piece_counts.model_file())
    exact, count, rnd = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True)), piece_counts.piece_counter(pieces), random.Random(8)
    for _ in range(3000):
        text = "".join(rnd.choice("aeinrst thde ñé一\n\U0001F600.") for _ in range(rnd.randrange(1, 80)))
        assert count(text) == len(exact.encode("▁" + text.replace(" ", "▁")).ids), text


def test_boundaries_are_optimal():
    rnd = random.Random(9)
    for _ in range(100):
        lengths = sorted(rnd.sample(range(1, 40), 8))
        counts = [rnd.randrange(1, 20) for _ in lengths]

        def padded(ends):
            return sum(c * min(e for e in ends if e >= n) for n, c in zip(lengths, counts))

        from itertools import combinations
        best = min(padded([*ends, lengths[-1]]) for ends in combinations(lengths[:-1], 2))
        assert padded(packing.best_boundaries(np.array(lengths), np.array(counts), 3)) == best


def test_packing_keeps_every_token_within_budget(spark):
    rnd = random.Random(10)
    sizes = [(i, rnd.choice([0, 1, 50, 300, 5000])) for i in range(500)]
    rows = packing.packed(spark.createDataFrame(sizes, "doc_id long, n_tokens long"), 1000, 4, 4000, slice_rows=50).collect()
    total = Counter()
    for r in rows:
        total[r.doc_id] += r.n_tokens
        assert r.n_tokens <= r.bucket <= 1000 and r.place < 4000 // r.bucket
    assert total == Counter({i: n for i, n in sizes if n})
    assert len({(r.bucket, r.batch, r.place) for r in rows}) == len(rows)


def test_token_store_gives_back_every_document(spark, tmp_path):
    rnd, path = random.Random(11), str(tmp_path / "store")
    texts = {i * 7: prose(rnd, rnd.randrange(0, 60)) + rnd.choice(["", " <|endoftext|> It's", " \x1cÉ ̈"]) for i in range(500)}
    docs = spark.createDataFrame([*texts.items(), (None, "nameless")], "doc_id long, text string")
    token_store.write_tokens(docs, path, tokens.tokenizer_file(), end_id=2)
    exact = Tokenizer.from_file(tokens.tokenizer_file())
    ids = {k: [*exact.encode(t, add_special_tokens=False).ids, 2] for k, t in texts.items()}
    wanted = spark.range(0, 3600, 5).withColumnRenamed("id", "doc_id")
    assert {r.doc_id: r.ids for r in token_store.token_ids(spark, path, wanted).collect()} == {k: v for k, v in ids.items() if k % 5 == 0}
    found = token_store.described(spark, path, docs).orderBy("start").collect()
    nameless = len(exact.encode("nameless", add_special_tokens=False).ids) + 1  # stored first, but no key leads to it
    starts = nameless + np.cumsum([0, *(len(ids[k]) for k in sorted(ids))])
    assert [tuple(r) for r in found] == [(k, s, len(ids[k]), zlib.crc32(np.array(ids[k], "<u4").tobytes())) for k, s in zip(sorted(ids), starts)]
    one = token_store.token_ids(spark, path, spark.range(7, 8).withColumnRenamed("id", "doc_id"))
    assert [r.ids for r in one.collect()] == [ids[7]]
    assert "EqualTo(number," in one._jdf.queryExecution().toString() or "In(number," in one._jdf.queryExecution().toString()


def test_models_are_accurate_on_held_out_documents(spark, data_dir):
    docs, known = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    for target, scores, least in (("quality", quality_classifier.quality_scores, 0.95), ("toxic", toxicity.toxicity_scores, 0.9)):
        right = scores(docs, known.where(~held)).join(known.where(held), "doc_id").agg(
            F.avg(((F.col("score") >= 0.5).cast("int") == F.col(target)).cast("int"))).first()[0]
        assert right >= least, (target, right)


def test_gapped_insults_stay_alike():
    kernel = toxicity.Kernel([b"nitwit"])  # a made-up training vocabulary of one mild insult
    near = {text: max(np.max(total) for total, _ in kernel.sentence_sums(text)) for text in (b"nitwit", b"n.i.t.w.i.t", b"nit-wit", b"n i t w i t", b"nitxwit", b"weather today")}
    assert near[b"weather today"] < 0.01 < min(v for k, v in near.items() if k != b"weather today")


def test_insults_count_wherever_they_stand(spark):
    rnd = random.Random(12)
    mild = ["nitwit", "dunderhead", "blockhead"]  # made-up examples of insults
    texts = [". ".join(prose(rnd, 8) + (f" {rnd.choice(mild)} {prose(rnd, 2)}" if i % 4 == 0 and k % 2 else "") for k in range(8)) for i in range(400)]
    long = ". ".join(prose(rnd, 12) for _ in range(300))
    texts += [long, f"{long}. you nitwit dunderhead blockhead. {prose(rnd, 12)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    toxic = {r.doc_id for r in toxicity.toxicity_scores(docs, known).where("score >= 0.5").collect()}
    assert toxic == {*range(0, 400, 4), 401}


def test_new_words_of_many_texts_are_compared_together(monkeypatch):
    rnd = random.Random(16)
    # Made-up texts of words that occur once, a quarter of them with a mild insult.
    texts = [" ".join("".join(rnd.choices("abcdefghij", k=rnd.randint(5, 10))) for _ in range(10)) + " nitwit" * (i % 4 == 0) for i in range(400)]
    sample = pd.DataFrame({"doc_id": range(400), "text": [t.encode() for t in texts], "label": [int(i % 4 == 0) for i in range(400)]})
    calls, real = [], toxicity.subsequences
    monkeypatch.setattr(toxicity, "subsequences", lambda words: calls.append(len(words)) or real(words))
    assert toxicity._fit(sample).startswith(b"nitwit\n")
    assert len(calls) < 600 and sum(calls) >= 2 * 320 * 10


def test_few_texts_are_split_into_words_at_a_time():
    encode, texts = tokens.word_encoder(tokens.tokenizer_file()), [f"{'some words ' * 200}{i % 9}" for i in range(4000)]
    encode(texts[:9])
    tracemalloc.start()
    try:
        ids = encode(texts)
        assert tracemalloc.get_traced_memory()[1] < 40e6
    finally:
        tracemalloc.stop()
    assert len(ids) == 4000


def test_token_counts_equal_the_tokenizer_s():
    texts = ["Two  words\n\tand 3,5 more.", "", None, "a\x01b \x01 c", "Größe ça và l'été", "x" * 300]
    exact = Tokenizer.from_file(tokens.tokenizer_file())
    assert tokens.word_counter(tokens.tokenizer_file())(texts) == [len(exact.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_landmarks_cover_rare_families_of_insults():
    rnd = random.Random(13)
    # Made-up insults: one family with a hundred endings, and a rare word.
    rows = [(i, f"{prose(rnd, 20)} {' '.join(f'numskull{a}{b}' for a in 'abcdefghij' for b in 'klmnopqrst') if i % 10 else 'zwyx'}", 1) for i in range(100)]
    rows += [(i, prose(rnd, 20), 0) for i in range(100, 400)]
    sample = pd.DataFrame([(i, text.encode(), label) for i, text, label in rows], columns=["doc_id", "text", "label"])
    assert b"zwyx" in toxicity._landmarks(sample)


def test_ordinary_passwords_and_secrets_around_card_numbers_are_masked(spark):
    rnd = random.Random(14)
    tokens_ = ["".join(rnd.choice("0123456789abcdef") for _ in range(40)) for _ in range(60)]
    # Made-up credentials; the first holds a well-known test card number.
    secrets = ["ab12cd34ef4111111111111111ab56cd78ef90ab", "hunter2", "sunshine", "p@ss!word", *tokens_]
    texts = [f"{prose(rnd, 9)} password = {s} {prose(rnd, 5)}" for s in secrets] + [f"{prose(rnd, 9)} monkey: {prose(rnd, 5)}"] * 60
    masked = [r.text for r in personal_data.masked(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()]
    assert masked == [t.replace(s, "[SECRET]") for t, s in zip(texts, secrets)] + texts[len(secrets):]


def test_changed_and_repeated_notices_are_found(spark):
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted"
    gpl = "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"
    cases = [(bsd, "bsd"), (bsd.replace("binary", "compiled"), "bsd"), (bsd.replace("source and ", "source "), "bsd"),
             (bsd.replace("binary", "any binary"), "bsd"), (gpl, "gpl-3"), (gpl.replace("published", "issued"), "gpl-3"),
             (gpl.replace("version 3", "version 2"), "gpl-2"), (gpl.replace("General", "Lesser General"), ""),
             ("the terms of the Mozilla Public License, v. 2.0.", "mpl-2"), ("All rights reserved.\n" * 9, "all-rights-reserved"),
             ("redistribution and use of water in the city", "")]
    rnd = random.Random(15)
    docs = spark.createDataFrame([(i, f"{prose(rnd, i % 3 * 5)} {text} {prose(rnd, 9)}") for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licenses.license_scan(docs).collect()} == {i: label for i, (_, label) in enumerate(cases)}
