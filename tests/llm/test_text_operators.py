"""Text operators against brute-force versions on small, odd rows."""

import collections
import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest

from tickloom.llm import chat, credentials, exact, lines, mixing, packing, quality, repeats, similar, suffixes, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# A clashing extra column, missing cells, ties, repeated rows, empty and long texts.
SCHEMA = "doc_id long, text string, lang string, source string, kept string, size long"


def made_up_texts() -> list[tuple]:
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeÉü") for _ in range(rng.randrange(2, 7))) for _ in range(300)]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randrange(1, 160))) for _ in range(40)]
    for text in texts[:12]:
        words = text.split(" ")
        words[len(words) // 2] = "changed"
        texts += [" ".join(words), text.upper(), text + "\n" + texts[-1][:80]]
    texts += ["", "x", "a a a a", "\n\n", "one\ntwo\none\n", "tail " * 3000, None, None]
    return [(i, t, (None, "en", "de")[i % 3], (None, "web", "Books", "é")[i % 4], "x", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def result(df) -> set:
    return {tuple(r) for r in df.collect()}


def test_copies_keep_the_largest_id(docs, rows, nothing):
    groups = collections.defaultdict(list)
    for row in rows:
        groups[hashlib.sha256((row[1] or "").translate(LOWER).encode()).hexdigest()].append(row[0])
    expected = {(i, max(ids), len(ids), i == max(ids), digest) for digest, ids in groups.items() for i in ids}
    assert result(exact.copy_groups(docs)) == expected
    # A filter that is far too small changes no result.
    assert result(exact.copy_groups(docs, bits=64)) == expected
    kept = exact.without_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {max(ids) for ids in groups.values()}
    assert exact.copy_groups(nothing).count() == exact.without_copies(nothing).count() == 0


def test_one_of_repeated_rows_stays(spark):
    same = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    assert exact.without_copies(same).count() == 2


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_match_brute_force(docs, rows, n, percent):
    sets, component = {}, {}
    for doc_id, text, *_ in rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets[doc_id] = {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
        component[doc_id] = doc_id
    for a in sets:
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = {k: new if v == old else v for k, v in component.items()}
    assert result(similar.similar_documents(docs, n, percent)) == {(i, len(s), component[i]) for i, s in sets.items()}


def test_large_group_of_near_copies_is_one_component(spark):
    words = [f"w{i}" for i in range(400)]
    copies = [(i, " ".join([*words[:i], "other", *words[i + 1 :]])) for i in range(120)]
    found = similar.similar_documents(spark.createDataFrame(copies, "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


def test_each_near_copy_is_first_compared_with_one_other(spark):
    words = [f"w{i}" for i in range(400)]
    copies = [(i, " ".join([*words[:i], "other", *words[i + 1 :]])) for i in range(20)]
    sets = similar._indexed_sets(spark.createDataFrame(copies, "doc_id long, text string"), 3, 90)
    entries = similar._index_entries(sets, 90).selectExpr("*", "set_id as component")
    pairs = similar._candidates(entries, 90, leads_only=True).collect()
    assert len(pairs) == len({r.b for r in pairs}) == 19


def test_repeated_passages_match_brute_force(docs, rows, nothing):
    first, expected = {}, set()
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for at in range(len(data) - 49):
            if first.setdefault(data[at : at + 50], doc_id) < doc_id:
                gone[at : at + 50] = True
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        expected.add((doc_id, len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
    found = {(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.without_repeats(docs).collect()}
    assert found == expected
    assert repeats.without_repeats(nothing).count() == 0


def test_suffix_array_is_sorted():
    for text in (b"mississippi banana aaaa aab mississippi", b"", b"a", bytes(range(256)) * 2):
        order = suffixes.suffix_array(np.frombuffer(text, dtype=np.uint8), 600)
        assert list(order) == sorted(range(len(text)), key=lambda i: text[i:])


def test_band_distance_matches_the_full_table():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    rng = random.Random(1)
    for _ in range(500):
        a, b = (bytes(rng.choice(b"ab") for _ in range(rng.randrange(9))) for _ in range(2))
        assert [lines.edits_within(a, b, most) for most in range(4)] == [distance(a, b) <= most for most in range(4)]


def classes_of(found) -> list[list]:
    classes = collections.defaultdict(list)
    for r in found:
        classes[r.class_id].append(r.doc_id)
    return sorted(map(sorted, classes.values()))


def test_lines_within_two_edits_are_linked(spark):
    line = "a line that is long enough to be compared"
    texts = [(1, f"{line}\n{line}"), (2, line.replace("long", "lang")), (3, line + "!?"), (4, "something else that is long too"), (5, None)]
    found = lines.similar_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    # The second and third lines are three edits apart, and linked through the first.
    assert classes_of(found) == [[1, 2, 3], [4]] and {r.doc_id: r.n_copies for r in found} == {1: 2, 2: 1, 3: 1, 4: 1}


def test_short_lines_are_linked_by_fewer_edits(spark):
    texts = ["Are is anwh reenen.", "Are, is anwh reenen.", "0123456789", "01x3456y89", "seven", "sevens", "eleven", "cat", "cot"]
    found = lines.similar_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert classes_of(found) == [[0, 1], [2, 3], [4, 5], [6], [7], [8]]


@pytest.mark.parametrize("part", [3, 2048])
def test_line_classes_match_brute_force(spark, monkeypatch, part):
    """Chains and groups of made-up lines, most of which share their segments."""
    monkeypatch.setattr(lines, "LINES_A_PART", part)
    rng = random.Random(8)
    texts = {"".join(rng.choice("ab") for _ in range(rng.randrange(3, 24))) for _ in range(150)} | {"é" * n for n in range(1, 9)}
    for text in sorted(texts)[:60]:
        at = rng.randrange(len(text))
        texts |= {text[:at] + rng.choice(("", "x", "yz")) + text[at + rng.randrange(2) :], text + text}
    texts = sorted(texts - {""})

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    component = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j, b in enumerate(texts[:i]):
            x, y = a.encode(), b.encode()
            if abs(len(x) - len(y)) <= 2 and distance(x, y) <= min(2, len(x) // 5, len(y) // 5) and component[i] != component[j]:
                old, new = component[i], component[j]
                component = [new if c == old else c for c in component]
    expected = collections.defaultdict(list)
    for i, c in enumerate(component):
        expected[c].append(i)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert classes_of(lines.similar_lines(docs).collect()) == sorted(expected.values())
    assert lines.similar_lines(docs.limit(0)).count() == 0


def test_texts_without_id_keep_their_lines(spark):
    rows = [(None, "only here\nthe same line"), (None, "the same line"), (1, "the same line\nthe same line"), (2, None)]
    docs = spark.createDataFrame([(*r, 1, [2]) for r in rows], "doc_id long, text string, _of long, repeated array<int>")
    left = sorted(((r.doc_id, r.text) for r in lines.without_repeated_lines(docs).collect()), key=str)
    assert left == sorted([rows[0], rows[1], (1, "the same line"), (2, None)], key=str)
    assert lines.without_repeated_lines(docs.limit(0)).columns == docs.columns


def test_every_copy_of_a_line_is_returned_and_removed(spark):
    line, near, other = "a line that is long enough", "a line that was long enough", "something else"
    texts = [(1, f"{other}\n\n{line}", "x"), (2, f"{line}\nonly here\n{near}\n", "x"), (3, line, "x"), (4, None, "x"), (5, "", "x")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, kept string").repartition(2)
    members = lines.line_members(docs).collect()
    classes = collections.defaultdict(set)
    for r in members:
        classes[r.class_id].add((r.doc_id, r.line_number))
    assert sorted(map(sorted, classes.values())) == [[(1, 0)], [(1, 2), (2, 0), (2, 2), (3, 0)], [(2, 1)]]
    assert len({r.line_id for r in members}) == 4
    left = lines.without_repeated_lines(docs)
    assert left.columns == docs.columns
    assert result(left) == {(1, texts[0][1], "x"), (2, "only here\n", "x"), (3, "", "x"), (4, None, "x"), (5, "", "x")}


def test_quality_counts_match_brute_force(docs, rows, nothing):
    expected = set()
    for doc_id, text, *_ in rows:
        text = text or ""
        words, covered = WORD.findall(text), set()
        windows = list(zip(words, words[1:], words[2:]))
        counts = collections.Counter(windows)
        for i, window in enumerate(windows):
            if counts[window] > 1:
                covered |= {i, i + 1, i + 2}
        written = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        expected.add((doc_id, len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(written) - len(set(written)), len(covered), failed))
    found = quality.quality_verdicts(docs).collect()
    assert {tuple(r)[:7] for r in found} == expected
    assert not any(r.base_failed and r.kept for r in found)
    assert quality.quality_verdicts(nothing).count() == 0


@pytest.mark.parametrize("junk_percent", [0, 30, 50])
def test_junk_is_rejected_however_much_a_source_holds(spark, junk_percent):
    rng = random.Random(3)

    # Made-up texts; junk has three symbols after each word.
    def text(junk):
        return " ".join(f"w{rng.randrange(10**6)}" + "#|$" * junk for _ in range(60))

    texts = [(i, text(i % 100 < junk_percent), "en", "web") for i in range(400)]
    found = quality.quality_verdicts(spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in found if r.kept} == {i for i in range(400) if i % 100 >= junk_percent}


def test_mix_meets_its_targets(docs, rows, nothing):
    mix = mixing.mix_sources(docs, block_words=16)
    taken = mixing.words_taken(mix).collect()
    assert len(taken) == len(rows)
    assert all(r.taken <= 3 * r["size"] for r in taken)
    for source in {r.source for r in taken}:
        own = [r for r in taken if r.source == source]
        assert sum(r.taken for r in own) == round(own[0].target)
    assert result(mixing.words_taken(mixing.mix_sources(docs, block_words=16))) == set(map(tuple, taken))
    slots = mix.pieces.groupBy("slot").sum("words").collect()
    assert max(r[1] for r in slots) <= 16
    assert mixing.words_taken(mixing.mix_sources(nothing)).count() == 0
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_shares_stop_at_the_limit_and_are_dealt_again():
    shares = {s.source: s.target for s in mixing.source_shares({"a": 10, "b": 100, None: 90})}
    assert shares == {"a": 30.0, "b": pytest.approx(170 * 2 / 3), None: pytest.approx(170 / 3)}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_packed_pieces_are_whole_and_gapless(docs, rows, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_vocabulary())
    expected = set()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, at in enumerate(range(0, len(ids), 512)):
            part = np.array(ids[at : at + 512], dtype="<u4")
            expected.add((doc_id, piece, at, len(part), zlib.crc32(part.tobytes())))
    found = packing.pack_documents(docs, capacity=512).toPandas()
    assert set(found.iloc[:, :5].itertuples(index=False, name=None)) == expected
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]]
        assert sequence.length.sum() <= 512
    assert packing.pack_documents(nothing).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_forms_of_a_word_are_tokenized_once_and_as_in_the_text():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_vocabulary())
    parts = packing._word_parts(tokenizer)
    assert [parts(w) for w in (b"Stone,", b"STONE", b"stone!!")] == [(b"stone", b","), (b"stone",), (b"stone", b"!!")]
    text = "Stone, STONE stone!! dog's 'shall 'S, x$!! 3., 12a) (b) ... \u20ac!! \u00c9t\u00e9, T\u0308x. e\u0301! a<|endoftext|> <|ENDOFTEXT|>, a_b_ \u00b2, \u0130."
    found = np.frombuffer(packing.word_tokenizer(packing.default_vocabulary())(text.encode()), "<u4")
    assert found.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_sequences_are_as_few_as_in_plain_best_fit():
    rng = random.Random(1)
    for capacity in (10, 64, 300):
        lengths = sorted((rng.randrange(1, capacity + 1) for _ in range(500)), reverse=True)
        room = []
        for length in lengths:
            fits = [i for i, r in enumerate(room) if r >= length]
            if fits:
                room[min(fits, key=room.__getitem__)] -= length
            else:
                room.append(capacity - length)
        runs = packing.best_fit_decreasing(dict(collections.Counter(lengths)), capacity)
        ends = {(a[0], a[1]): b[1] for a, b in zip(runs, runs[1:]) if a[0] == b[0]}
        counts = collections.Counter(lengths)
        used = {s + i for length, rank, s, _ in runs for i in range(ends.get((length, rank), counts[length]) - rank)}
        assert len(used) == len(room)


def test_every_stretch_of_the_mix_holds_the_weights(spark):
    shares = mixing.source_shares({"a": 50_000, "b": 40_000, "c": 30_000})
    slots = [r.source_no for r in mixing.schedule(spark, shares, block_words=16).orderBy("slot").collect()]
    expected = np.array([s.target for s in shares]) / sum(s.target for s in shares)
    for start in range(0, len(slots) - 400, 173):
        share = np.bincount(slots[start : start + 400], minlength=3) / 400
        assert np.abs(share - expected).max() < 0.02


def test_secrets_by_pattern_and_by_format(spark):
    rng = random.Random(2)

    def code(n):
        return "".join(rng.choice("0123456789abcdef") for _ in range(n))

    # Made-up credentials, order numbers and card numbers.
    texts = [f"password={code(18)} order {rng.randrange(10**15, 10**16)} and more" for _ in range(150)]
    hidden = code(18)
    texts += [f"é {hidden} stands alone", "secret=tok", "token: abcdef AKIA" + "A1" * 8, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in credentials.find_secrets(docs, credentials.fit_scorer(docs)).collect()}
    assert all(found[i] == [("assign", 0, 27)] for i in range(150))
    assert found[150] == [("format", 2, 20)]
    assert found[151] == found[153] == found[154] == []
    assert found[152] == [("assign", 0, 13), ("access", 14, 34)]


@pytest.mark.parametrize("percent", [10, 30])
def test_many_secrets_without_a_name_are_found(spark, percent):
    rng = random.Random(6)

    def code():
        return "".join(rng.choice("0123456789abcdef") for _ in range(18))

    # Made-up credentials, and order numbers beside them.
    named = [(i, f"password={code()}") for i in range(200)]
    bare = [(i, code() if i % 100 < percent else f"{rng.randrange(10**15, 10**16)}") for i in range(1000, 1500)]
    docs = spark.createDataFrame(named + bare, "doc_id long, text string")
    found = {r.doc_id for r in credentials.find_secrets(docs, credentials.fit_scorer(docs)).collect() if any(s.kind == "format" for s in r.spans)}
    secret = {i for i, _ in bare if i % 100 < percent}
    assert found <= secret
    assert len(found) >= 0.95 * len(secret)


def test_toxic_words_are_found_in_unseen_texts():
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(400)]

    # Made up: "zork" and "zorking" stand for insults.
    def text(toxic):
        chosen = [rng.choice(words) for _ in range(60)]
        if toxic:
            chosen[rng.randrange(60)] = rng.choice(["zork", "zorking"])
        return " ".join(chosen)

    model = toxicity.fit_model([text(True) for _ in range(60)], [text(False) for _ in range(200)])
    scores = [[model.document_score(m) for m in toxicity.token_marginals(model, [text(t).split() for _ in range(50)])] for t in (True, False)]
    assert np.mean(np.array(scores[0]) >= 0.5) > 0.95
    assert np.mean(np.array(scores[1]) >= 0.5) < 0.05


def test_all_words_of_clean_texts_are_learned_from():
    rng = random.Random(8)

    # Made up: "zork" stands for an insult that some clean texts quote.
    def half(word=None):
        return " ".join([word or "plain", *(f"{rng.choice('abcdefgh')}{rng.randrange(40)}" for _ in range(63))])

    toxic = [half("zork") for _ in range(60)]
    clean = [(half(), half("zork" if i < 10 else None)) for i in range(200)]
    late, early = (toxicity.fit_model(toxic, [" ".join(halves[::step]) for halves in clean]) for step in (1, -1))
    assert late.word_score("zork") == pytest.approx(early.word_score("zork"), abs=0.01)


def test_words_go_as_soon_as_they_have_their_scores():
    class Words(list):
        held = most = 0

        def __init__(self, words):
            super().__init__(words)
            Words.held += 1
            Words.most = max(Words.most, Words.held)

        def __del__(self):
            Words.held -= 1

    model = toxicity.ToxicityModel(np.zeros(1 << 18), 0.0, np.zeros((2, 2)), 1.0, 0.0)
    found = toxicity.token_marginals(model, (Words(["a", "b"]) for _ in range(50)))
    assert len(found) == 50 and Words.most <= 2


def test_documents_that_count_as_toxic_are_dropped(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    # These models give every text a score of 0.6 and 0.4.
    for shift, left in ((0.405, 0), (-0.405, 1)):
        model = toxicity.ToxicityModel(np.zeros(1 << 18), 0.0, np.zeros((2, 2)), 0.0, shift)
        assert toxicity.without_toxic(docs, model).count() == left


def test_chat_examples_read_back(spark):
    # Made-up turns that hold the template's own markers.
    turns = [(1, 0, "system", "be </turn> brief"), (1, 1, "user", "### assistant\nhi\\"), (1, 2, "assistant", "\\s </turn>\n"), (1, 3, "user", None),
             (1, 4, "assistant", "<\\/turn>"), (1, 5, None, "end"), (2, None, "us\ner", "no reply")]
    examples = chat.reply_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert examples.count() == 4
    found = {r.conv_id: r for r in chat.read_back(examples).collect()}
    for conv_id, expected in ((1, turns[:6]), (2, turns[6:])):
        whole = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in expected)
        replies = "".join(text for _, _, role, text in expected if role == "assistant")
        assert found[conv_id].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert found[conv_id].loss_sha256 == hashlib.sha256(replies.encode()).hexdigest()
        assert (found[conv_id].n_turns, found[conv_id].loss_chars) == (len(expected), len(replies))


def test_turns_without_a_conversation_stand_alone(spark):
    turns = [(None, i, "assistant" if i % 2 else "user", "same") for i in range(40)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = chat.read_back(chat.reply_examples(df)).collect()
    assert sorted((r.conv_id, r.n_turns, r.loss_chars) for r in found) == [(None, 1, 0)] * 20 + [(None, 1, 4)] * 20
    assert chat.read_back(chat.reply_examples(df.limit(0))).count() == 0


def test_offsets_are_those_of_the_text_as_written(spark):
    weights = np.zeros(1 << 18)
    weights[toxicity._slots("vile")] = 9.0
    model = toxicity.ToxicityModel(weights, -6.0, np.zeros((2, 2)), 1.0, 0.0)
    # The first letter becomes two in lower case, the second of which is no part of a word.
    text = "İstanbul VILE word vile end"
    found = toxicity.toxicity_scores(spark.createDataFrame([(1, text)], "doc_id long, text string"), model).first()
    assert [text[s.start : s.end] for s in found.spans] == ["VILE", "vile"]


def test_very_long_labelled_texts_are_not_fetched(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE_CHARACTERS", 1600)
    fetched = {}
    monkeypatch.setattr(toxicity, "fit_model", lambda toxic, clean: fetched.update({1: toxic, 0: clean}))
    docs = spark.createDataFrame([(i, "x" * (10**6 if i == 3 else 90)) for i in range(60)], "doc_id long, text string")
    toxicity.train(docs, docs.selectExpr("doc_id", "cast(doc_id < 20 as int) AS toxic"))
    assert len(fetched[1]) == len(fetched[0]) == 17 and {len(t) for texts in fetched.values() for t in texts} == {90}


def test_marginals_match_all_taggings():
    rng = np.random.default_rng(2)
    scores, moves, lengths = rng.normal(size=(3, 6)), rng.normal(size=(2, 2)), np.array([6, 4, 1])
    marginals, pairs = toxicity.forward_backward(scores, lengths, moves, with_pairs=True)
    for row, length in enumerate(lengths):
        total, toxic, moved = 0.0, np.zeros(length), np.zeros((2, 2))
        for tags in itertools.product((0, 1), repeat=int(length)):
            weight = np.exp(sum(scores[row, i] * t for i, t in enumerate(tags)) + sum(moves[a, b] for a, b in zip(tags, tags[1:])))
            total += weight
            toxic += weight * np.array(tags)
            for a, b in zip(tags, tags[1:]):
                moved[a, b] += weight
        np.testing.assert_allclose(marginals[row, :length], toxic / total)
        np.testing.assert_allclose(pairs[row], moved / total, atol=1e-12)


def test_very_long_strings_teach_no_formats(spark):
    # Made-up credentials beside one very long code-like string.
    texts = [f"password=a1b2c3d4{i:04d}" for i in range(50)] + ["0a" * 500_000, "token=" + "9f" * 500_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scorer = credentials.fit_scorer(docs)
    found = {r.doc_id: r.spans for r in credentials.find_secrets(docs, scorer).collect()}
    assert found[51][0].kind == "assign" and found[51][0].end == 6 + 10**6


def test_an_unusual_but_consistent_source_is_kept(spark):
    rng = random.Random(5)

    # Made-up texts; code has a symbol after every other word.
    def text(code):
        return " ".join(f"w{rng.randrange(10**6)}" + "|" * (code and i % 2) for i in range(80))

    texts = [(i, text(i < 400), "en", "code" if i < 400 else "web") for i in range(2000)]
    texts += [(2000, text(False).replace("w", "#|$"), "en", "new")]
    found = quality.quality_verdicts(spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in found if not r.kept} == {2000}


def test_tags_do_not_depend_on_the_texts_beside(monkeypatch):
    weights = np.zeros(1 << 18)
    weights[toxicity._slots("vile")] = 3.0
    model = toxicity.ToxicityModel(weights, -2.0, np.array([[1.0, -1.0], [-1.0, 1.0]]), 1.0, 0.0)
    texts = [["vile"] * (i % 3) + ["word"] * i for i in range(40)] + [["vile", "word"] * 200]
    together = toxicity.token_marginals(model, texts)
    monkeypatch.setattr(toxicity, "_TOKENS", 50)
    for words, one, other in zip(texts, together, toxicity.token_marginals(model, texts)):
        assert len(one) == len(words)
        np.testing.assert_allclose(one, other)
