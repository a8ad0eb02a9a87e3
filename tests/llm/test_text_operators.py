"""Secrets, shards, conversations, segmentations and the models, on rows made here."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomlens.llm import chat, language_model, quality, secret_scan, segmentation, sharding, toxicity

DOCS = "doc_id long, text string, spans string, kinds string, shard int, score string, grade string"


def docs_of(spark, texts):
    """Rows with columns whose names the operators add or use themselves."""
    return spark.createDataFrame([(i, t, "s", "k", 3, "c", "g") for i, t in texts], DOCS)


def test_trigram_queries_follow_the_patterns():
    assert secret_scan.trigram_query("(ab)?cde+f") == [frozenset({"abc", "bcd", "cde"}), frozenset({"cde"})]
    assert secret_scan.trigram_query("[ab]{9}") == [] and secret_scan.trigram_query("abc|d") == []


def test_secrets_are_found_where_brute_force_finds_them(spark):
    # Credentials made up for the test.
    parts = ['password = "abcdefgh1"', "token:short", "TOKEN= tokentoken99", "AKIA0123456789ABCD", "AKIA12", "0123456789abcdef" * 2, "é😀", "api_key='x'", "\n", " word "]
    rng = random.Random(2)
    texts = [(i, "".join(rng.choices(parts, k=rng.randrange(9)))) for i in range(80)] + [(90, None), (91, ""), (91, parts[0]), (None, parts[0])]
    found = secret_scan.find_secrets(docs_of(spark, texts), "doc_id")
    got = sorted((str(r.doc_id), [(s.kind, s.start, s.end) for s in r.spans]) for r in found.collect())

    def expected(text):
        spans = [(m.start(), i, rule.kind, m.end()) for i, rule in enumerate(secret_scan.RULES)
                 for m in re.finditer(rule.pattern, text or "") if len(m[rule.group]) >= rule.min_length]
        return [(kind, start, end) for start, _, kind, end in sorted(spans)]

    assert got == sorted((str(i), expected(t)) for i, t in texts)
    text = found.where("doc_id = 91 and text <> ''").select(secret_scan.redacted(F.col("text"), F.col("spans"))).first()[0]
    assert text == '[REDACTED]"'
    assert secret_scan.find_secrets(docs_of(spark, texts).limit(0), "doc_id").count() == 0


def test_no_part_of_a_private_key_survives(spark):
    # Keys made up for the test.
    body = "\n".join(["MIIEx0+/" * 8] * 20 + ["Zz9="])
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    fields = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"
    public = f"-----BEGIN PUBLIC KEY-----\n{'Ab+/' * 9}\n-----END PUBLIC KEY-----"
    cases = [
        (f"a {begin}\n{body}\n{end} b", "a [REDACTED] b"),
        (f"a {begin}\n{fields}{body}\n{end} b", "a [REDACTED] b"),
        (f"a {begin}\n{fields}{body}\nand so on", "a [REDACTED]\nand so on"),
        (f"a {begin}\n{body}", "a [REDACTED]"),
        (f'"{begin}\n{body}\n{end}"'.replace("\n", "\\n"), '"[REDACTED]"'),
        (f'"{begin}\n{body}"'.replace("\n", "\\n"), '"[REDACTED]"'),
        (f"{begin} is how keys begin. {begin}\n{body}\n{end}", "[REDACTED] is how keys begin. [REDACTED]"),
        (f"{begin}\n" + f"{body}\n" * 2000 + "- " * 50_000 + ".", None),
        (f"{begin}\n" + f"{body}\n" * 2000 + "- " * 50_000 + end, "[REDACTED]"),
        (public, public),
    ]
    found = secret_scan.find_secrets(docs_of(spark, [(i, t) for i, (t, _) in enumerate(cases)]), "doc_id")
    got = dict(found.select("doc_id", secret_scan.redacted(F.col("text"), F.col("spans"))).collect())
    assert [got[i] for i, (_, clean) in enumerate(cases) if clean] == [clean for _, clean in cases if clean]
    assert not any("MIIEx0" in text for text in got.values())


def test_shards_hold_every_row_once_in_even_numbers(spark, scratch):
    texts = [(i, "x" * (i % 50)) for i in range(1000)] + [(5, "xxxxx"), (None, None)]
    df = docs_of(spark, texts)
    run = lambda name: sharding.write_shuffled_shards(df, f"{scratch}/{name}", ["doc_id"], F.length("text"), shards=7, bucket_bytes=2000)
    rows = run("a").collect()
    places = Counter(r.shard for r in rows)
    assert Counter((r.doc_id, r.text) for r in rows) == Counter(texts)
    assert max(places.values()) - min(places.values()) <= 1 and len(places) == 7
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in places.items())
    assert sorted(map(str, rows)) == sorted(map(str, run("b").collect()))
    order = [r.doc_id or 0 for r in sorted(rows, key=lambda r: (r.shard, r.slot))]
    assert abs(np.corrcoef(order, range(len(order)))[0, 1]) < 0.15
    assert sharding.write_shuffled_shards(df.limit(0), f"{scratch}/c", ["doc_id"], F.length("text")).count() == 0


def test_rows_that_share_a_key_are_spread_over_the_shards(spark, scratch):
    texts = [(None, f"{i:020}") for i in range(400)] + [(1, "x" * 20)] * 400 + [(i, "y" * 20) for i in range(2, 402)]
    run = lambda name: sharding.write_shuffled_shards(docs_of(spark, texts), f"{scratch}/{name}", ["doc_id"], F.length("text"), shards=8, bucket_bytes=1000)
    rows = run("a").collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter(texts)
    assert sorted((r.shard, r.slot) for r in rows) == [(s, k) for s in range(8) for k in range(150)]
    for key in (None, 1):
        places = Counter(r.shard for r in rows if r.doc_id == key)
        assert len(places) == 8 and max(places.values()) < 120
    assert sorted(map(str, rows)) == sorted(map(str, run("b").collect()))


def test_conversations_round_trip_and_mask_only_answers(spark, tokenizer_dir):
    # Chat turns made up for the test, with control strings in them.
    turns = [(1, 0, "user", "hi <|end|> \\"), (1, 1, "assistant", " <|turn|>é😀\n\n"), (1, 1, "assistant", None), (1, 2, None, "<\\|text|>"), (1, 3, "assistant", "bye."), (2, 0, "user", None), (None, 0, "assistant", "x")]
    df = spark.createDataFrame([(*t, "extra") for t in turns], "conv_id long, turn int, role string, text string, turns string")
    rows = {r.conv_id: r for r in chat.format_conversations(df, tokenizer_dir).collect()}
    assert chat.turns_of(rows[1].formatted) == [("user", "hi <|end|> \\"), ("assistant", ""), ("assistant", " <|turn|>é😀\n\n"), ("", "<\\|text|>"), ("assistant", "bye.")]
    learned = lambda r: chat.unescaped("".join(r.formatted[s.start:s.stop] for s in r.loss_spans))
    assert learned(rows[1]) == " <|turn|>é😀\n\nbye." and learned(rows[2]) == "" and learned(rows[None]) == "x"
    tokenizer = chat.load_tokenizer(open(f"{tokenizer_dir}/byte_bpe_50k.json", encoding="utf-8").read())
    masked = [i for i, m in zip(rows[1].token_ids, rows[1].loss_mask) if m]
    assert chat.unescaped(tokenizer.decode(masked)) == " <|turn|>é😀\n\nbye."


def test_segmentations_decode_and_do_not_repeat(spark, tokenizer_dir):
    texts = [(1, "the cat sat"), (2, " ▁ a\n\n\tÊ中😀 "), (3, None), (4, ""), (4, ""), (5, "x" * 3000), (6, "2². a1.b")]
    df = docs_of(spark, texts)
    rows = segmentation.sample_segmentations(df, "doc_id", samples=3, model_dir=tokenizer_dir).collect()
    assert all(r.decoded == (dict(texts)[r.key] or "") and r.log_chance <= 1e-4 and r.log_inclusion <= 0 for r in rows)
    counts = Counter(r.key for r in rows)
    assert counts == {1: 3, 2: 3, 3: 1, 4: 2, 5: 3, 6: 3}
    assert len({tuple(r.piece_ids) for r in rows if r.key == 1}) == 3
    again = segmentation.sample_segmentations(df.repartition(5), "doc_id", samples=3, model_dir=tokenizer_dir).collect()
    assert Counter(map(str, rows)) == Counter(map(str, again))


def test_words_are_added_once_and_found_again(tokenizer_dir, monkeypatch):
    monkeypatch.setattr(segmentation, "CHUNK", 5)
    pieces = segmentation.Pieces(f"{tokenizer_dir}/piece_bpe_32k.model")
    lattice = segmentation.Lattice(pieces)
    texts = ["the cat, the  cat2.\n", None, "", "a² extraordinary 中😀 the"]
    starts = lattice.starts_of(texts)
    known = lattice.n_edges
    assert len(lattice.numbers) == len(set(np.concatenate(starts).tolist()))
    assert all((a == b).all() for a, b in zip(starts, lattice.starts_of(texts), strict=True)) and lattice.n_edges == known
    sampler = segmentation.Sampler(lattice)
    for text, nodes in zip(texts, starts):
        owners, edges = sampler.walk(nodes, np.arange(len(nodes), dtype=np.uint64))
        assert pieces.decode(sampler.ids[edges]) == (text or "") and (np.unique(owners) == np.arange(len(nodes))).all()


def test_segmentations_are_drawn_by_their_chance(tokenizer_dir):
    lattice = segmentation.Lattice(segmentation.Pieces(f"{tokenizer_dir}/piece_bpe_32k.model"))
    starts, = lattice.starts_of(["the a"])
    n = 4000
    first, weighted, chance = Counter(), Counter(), {}
    for drawn in segmentation.Sampler(lattice).distinct([starts] * n, 2, [np.random.default_rng(i) for i in range(n)]):
        for k, (ids, log, inclusion) in enumerate(drawn):
            key = tuple(ids.tolist())
            chance[key] = math.exp(log)
            first[key] += k == 0
            weighted[key] += math.exp(-inclusion) / n
    top = sorted(chance, key=chance.get)[-3:]
    assert all(abs(first[k] / n - chance[k]) < 0.03 for k in top)
    assert all(abs(weighted[k] - 1) < 0.35 for k in top)


def test_chances_equal_those_of_all_segmentations_counted_out(tokenizer_dir):
    pieces = segmentation.Pieces(f"{tokenizer_dir}/piece_bpe_32k.model")
    weights = {}

    def spell(text, ids, weight):
        if not text:
            weights[ids] = weight
        for size in range(1, len(text) + 1):
            for i in by_text.get(text[:size], ()):
                spell(text[size:], (*ids, i), weight + pieces.logs[i])

    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=f"{tokenizer_dir}/piece_bpe_32k.model")
    by_text = {}
    for i in range(model.get_piece_size()):
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)):
            by_text.setdefault(model.id_to_piece(i), []).append(i)
    spell("▁the▁cat", (), 0.0)
    total = math.log(sum(math.exp(w) for w in weights.values()))
    lattice = segmentation.Lattice(pieces)
    starts, = lattice.starts_of(["the cat"])
    drawn, = segmentation.Sampler(lattice).distinct([starts], len(weights) + 5, [np.random.default_rng(1)])
    assert {tuple(ids.tolist()) for ids, _, _ in drawn} == set(weights)
    assert all(abs(chance - weights[tuple(ids.tolist())] + total) < 1e-4 for ids, chance, _ in drawn)


def made_up_documents():
    rng = random.Random(8)
    words = [f"w{i}" for i in range(200)]
    texts = []
    for i in range(400):
        bad, loud = i % 4 == 0, i % 5 == 0
        text = rng.choices(words, k=60) + ["idiot"] * (rng.randrange(1, 6) if bad else 0)
        rng.shuffle(text)
        texts.append((i, " ".join(w.upper() + "!!" if loud else w for w in text), int(bad), int(not loud)))
    return texts


def test_severity_separates_held_out_texts(spark):
    rows = made_up_documents()
    df = docs_of(spark, [r[:2] for r in rows] + [(900, None), (901, "")])
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 3], "doc_id long, toxic int")
    scored = toxicity.score_severity(df, toxicity.fit_severity(df, labels, "doc_id", "toxic")).collect()
    truth = {r[0]: r[2] for r in rows} | {900: 0, 901: 0}
    held_out = [r for r in scored if r.doc_id % 3 == 0]
    assert sum(r.toxic != truth[r.doc_id] for r in held_out) <= len(held_out) * 0.02
    assert all(0 <= r.severity <= 3 for r in scored)
    mentions = {r[0]: r[1].lower().count("idiot") for r in rows}
    mean = lambda few: np.mean([r.severity for r in held_out if mentions.get(r.doc_id, 0) in few])
    assert mean((1, 2)) < mean((4, 5))
    nothing = toxicity.fit_severity(df, labels.limit(0), "doc_id", "toxic")
    assert not any(r.toxic for r in toxicity.score_severity(df, nothing).collect())


def test_quality_separates_held_out_texts(spark):
    rows = made_up_documents()
    df = docs_of(spark, [r[:2] for r in rows] + [(900, None)])
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows if r[0] % 3], "doc_id long, quality int")
    scored = quality.score_quality(df, quality.fit_quality(df, labels, "doc_id", "quality")).collect()
    truth = {r[0]: r[3] for r in rows}
    held_out = [r for r in scored if r.doc_id % 3 == 0 and r.doc_id in truth]
    assert sum((r.score >= 0.5) != truth[r.doc_id] for r in held_out) <= len(held_out) * 0.02
    assert quality.score_quality(df.limit(0), quality.fit_quality(df, labels.limit(0), "doc_id", "quality")).count() == 0


def test_pairs_of_features_are_learned():
    x = np.random.default_rng(1).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.fit_additive(x, y)
    assert (0, 1) in model.pairs and np.mean((model.chance(x) > 0.5) == y) > 0.95


def test_slopes_of_the_network_match_differences():
    random_ = np.random.default_rng(3)
    network = language_model.Network.start(np.ones(language_model.LISTED_CLASSES + language_model.ENDINGS), np.ones((language_model.LISTED_CLASSES, language_model.CLASS_WORDS)))
    for name in vars(network):
        setattr(network, name, getattr(network, name).astype(float))
    symbols = [random_.integers(0, 2100, 3) for _ in range(4)]

    def forward():
        state, states, traces = np.zeros((3, language_model.STATE)), [], []
        for now in symbols:
            states.append(state)
            state, trace = network.step(state, now)
            traces.append(trace)
        return states, traces

    def loss():
        return -network.output(np.concatenate(forward()[0]), np.concatenate(symbols))[0].sum()

    slopes = language_model.Network(*(np.zeros_like(v) for v in vars(network).values()))
    states, traces = forward()
    _, back = network.output(np.concatenate(states), np.concatenate(symbols), slopes)
    language_model._backwards(network, slopes, np.split(back, 4), traces, symbols)
    for name, at in (("recurrent", (2, 5)), ("recurrent", (4, 70)), ("inputs", (symbols[0][0], 40)), ("inputs", (symbols[1][2], 80)), ("to_class", (1, 3)), ("class_bias", (0,))):
        value = getattr(network, name)
        value[at] += 1e-5
        up = loss()
        value[at] -= 2e-5
        assert (up - loss()) / 2e-5 == pytest.approx(getattr(slopes, name)[at], rel=1e-3, abs=1e-6)
        value[at] += 1e-5


def test_likelihoods_follow_counts_and_beat_frequencies(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 20)
    rng = random.Random(1)
    texts = [(i, " ".join(rng.choice((["a", "b"], ["c", "d"])[i % 2]) for _ in range(30)) + f" rare{i % 60}") for i in range(200)] + [(500, None), (501, "new A")]
    df = docs_of(spark, texts)
    rows = language_model.score_texts(df, "doc_id", F.col("doc_id") < 150, passes=4).collect()
    counts = Counter(w for i, t in texts if i < 150 for w in language_model.tokens(t))
    total, kinds = sum(counts.values()), len(counts)
    for r in rows:
        words = language_model.tokens(dict(texts)[r.id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in words))
    held_out = [r for r in rows if not r.train]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert language_model.score_texts(df.limit(0), "doc_id", F.lit(True)).count() == 0


def test_chances_of_all_words_sum_to_one():
    random_ = np.random.default_rng(2)
    mass = random_.random((language_model.LISTED_CLASSES, language_model.CLASS_WORDS)) + 0.1
    network = language_model.Network.start(random_.random(language_model.LISTED_CLASSES + language_model.ENDINGS) + 0.1, mass)
    every = np.arange(language_model.LISTED + language_model.ENDINGS)
    for state in random_.normal(size=(3, language_model.STATE)).astype(np.float32):
        chances, _ = network.output(np.tile(state, (len(every), 1)), every)
        assert np.exp(chances.astype(float)).sum() == pytest.approx(1, abs=1e-4)


def test_frequent_words_keep_ties_together(spark):
    counts = spark.createDataFrame([(w.encode(), n) for w, n in (("a", 5), ("b", 3), ("c", 3), ("d", 1), ("e", 1))], "word binary, n long")
    for most, words in ((5, "abcde"), (4, "abc"), (3, "abc"), (2, "a"), (0, "")):
        assert [w.decode() for w, _ in language_model.frequent_words(counts, most)] == list(words)


def test_the_network_learns_from_every_training_text(spark):
    texts = ["a " * (i % 7) for i in range(3000)] + ["b b"] * 5
    rows = spark.createDataFrame([(None if "b" in t else i, t) for i, t in enumerate(texts)], "id long, text string").repartition(3)
    places = {language_model.END: 0, b"a": 1, b"b": 2}
    mass = np.ones((language_model.LISTED_CLASSES, language_model.CLASS_WORDS))
    start = language_model.Network.start(np.ones(language_model.LISTED_CLASSES + language_model.ENDINGS), mass)
    n_tokens = sum(len(language_model.tokens(t)) for t in texts)
    network, learned = language_model.train_on_all(start, rows, places, n_tokens)
    assert learned == n_tokens
    after, before = (language_model.log_chances(n, [np.array([1, 1, 1, 0])])[0] for n in (network, start))
    assert after > before


def _even_network():
    mass = np.ones((language_model.LISTED_CLASSES, language_model.CLASS_WORDS))
    return language_model.Network.start(np.ones(language_model.LISTED_CLASSES + language_model.ENDINGS), mass)


def test_a_long_text_is_learned_from_beside_the_others(monkeypatch):
    texts = [np.ones(5000, np.int32), *[np.arange(5, dtype=np.int32)] * 2000]
    steps, step = [], language_model.Network.step
    monkeypatch.setattr(language_model.Network, "step", lambda self, *given: steps.append(1) or step(self, *given))
    assert language_model.train(_even_network(), [texts]) == 15000
    assert len(steps) <= language_model.PIECE


def test_texts_in_one_stream_do_not_touch_each_other():
    random_ = np.random.default_rng(3)
    network = _even_network()
    texts = [random_.integers(0, 2100, n).astype(np.int32) for n in (70, 1, 30, 5, 1500, 26)]
    language_model.train(network, [texts])
    alone = [language_model.log_chances(network, [t])[0] for t in texts]
    for width in (1, 2, 512):
        assert language_model.log_chances(network, texts, width) == pytest.approx(alone, rel=1e-5)

    def slopes_of(symbols, over):
        slopes = language_model.Network(*(np.zeros_like(v) for v in vars(network).values()))
        state, states, traces = np.zeros((1, language_model.STATE), np.float32), [], []
        for now, last in zip(symbols, over):
            states.append(state)
            state, trace = network.step(state, now, last)
            traces.append(trace)
        _, back = network.output(np.concatenate(states), np.concatenate(symbols), slopes)
        language_model._backwards(network, slopes, np.split(back, len(symbols)), traces, symbols)
        return slopes

    symbols, over = [np.array([s]) for s in (7, 2070, 9, 7)], [np.array([o]) for o in (False, True, False, True)]
    both, first, second = slopes_of(symbols, over), slopes_of(symbols[:2], over[:2]), slopes_of(symbols[2:], over[2:])
    for name in vars(network):
        np.testing.assert_allclose(getattr(both, name), getattr(first, name) + getattr(second, name), atol=1e-5)
