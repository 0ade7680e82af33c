"""Text operators against plain Python versions, on small made-up corpora with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from demandflow.llm import (exact_dedup, language_id, line_dedup, near_dedup, packing, personal_data,
                            repeated_passages, sentence_pieces, staging, suffix_arrays, token_counts, word_tokens)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, row int"


def words(rng: random.Random, n: int, start: str = "w") -> str:
    return " ".join(f"{start}{rng.randrange(5000)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: copies, near copies, shared passages and lines, nulls and empty texts."""
    rng = random.Random(7)
    base = [words(rng, 120) for _ in range(12)]
    texts = [*base, base[0], base[0], base[1].replace(" ", "  "), None, "", " \t\n", "one two", "ONE  two", "é" * 300]
    texts += [base[2].replace(base[2].split()[40], "changed"), base[3] + " end", "x " * 400, words(rng, 30000)]
    texts += [words(rng, 20) + "\n" + base[4][:400] + "\nLicence text \n" + words(rng, 20) for _ in range(12)]
    rows = [(i, t, "en", "s", len(t or ""), "clash", 1) for i, t in enumerate(texts)]
    return [*rows, (None, base[5], None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_exact_duplicates(docs, rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(i)
    expected = {(i, min((x for x in g if x is not None), default=None), len(g), hashlib.sha256(t.encode()).hexdigest())
                for t, g in groups.items() for i in g}
    for counters in (1000, 2):
        found = exact_dedup.exact_duplicates(docs, counters=counters).collect()
        assert {(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found} == expected
        assert sum(r.kept for r in found) == len(groups)
    left = exact_dedup.without_exact_duplicates(docs.unionByName(docs))
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates(docs, rows):
    def shingles(text, k=5):
        own = (text or "").encode().lower().split()
        return {tuple(own[i:i + k]) for i in range(max(1, len(own) - k + 1))} if own else set()

    sets = [shingles(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    found = near_dedup.near_duplicates(docs).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {
        (rows[i][0], len(sets[i]), rows[group[i]][0]) for i in range(len(rows))}
    assert sum(r.kept for r in found) == len(set(group))
    assert near_dedup.without_near_duplicates(docs).count() == len(set(group))
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("bucket_pairs", [near_dedup.BUCKET_PAIRS, 0])
def test_near_duplicates_among_pages_of_one_template(monkeypatch, spark, bucket_pairs):
    # Made-up pages, 50 to 75 % alike; some have a near copy, with up to 25 words changed or added.
    monkeypatch.setattr(near_dedup, "BUCKET_PAIRS", bucket_pairs)
    rng = random.Random(5)
    template = words(rng, 200, "t").split()
    pages = [template[:100] + words(rng, rng.randint(35, 90)).split() + template[100:] for _ in range(150)]
    for page in pages[:60]:
        copy = page + words(rng, rng.randrange(20)).split()
        for _ in range(rng.randrange(6)):
            copy[rng.randrange(len(copy))] = "changed"
        pages.append(copy)
    sets = [{tuple(p[i:i + 5]) for i in range(len(p) - 4)} for p in pages]
    group = list(range(len(pages)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(p)) for i, p in enumerate(pages)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()}
    assert found == dict(enumerate(group)) and 150 <= len(set(group)) < 190


def test_pages_below_the_threshold_are_not_joined_to_each_other(monkeypatch, spark):
    # Made-up pages, most of them about 60 % alike; the last is a near copy of the first.
    monkeypatch.setattr(near_dedup, "BUCKET_PAIRS", 0)
    draw, staged, pairs = random.Random(3), near_dedup.staged, []
    template = [f"common{i}" for i in range(100)]
    pages = [" ".join(template + [f"w{p}x{i}" for p in sorted(draw.sample(range(30), 6)) for i in range(8)]) for _ in range(80)]
    pages.append(pages[0] + " more")

    def counted(df, name):
        table = staged(df, name)
        if name == "pairs":
            pairs.append(table.count())
        return table

    monkeypatch.setattr(near_dedup, "staged", counted)
    docs = spark.createDataFrame(list(enumerate(pages)), "doc_id long, text string")
    sets = [{tuple(words[i:i + 5]) for i in range(len(words) - 4)} for words in map(str.split, pages)]
    links = [(a, b) for a in range(81) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()}
    assert all(found[a] == found[b] for a, b in links) and found[80] == found[0]
    assert pairs[-1] < 500


def test_broadcasts_are_bounded_by_bytes(spark):
    rows = spark.range(100).selectExpr("id", "sequence(1L, if(id = 0, 2000000L, 1L)) AS places")
    hint = "ResolvedHint (strategy=broadcast)"
    assert hint not in staging.small_or_shuffled(rows)._jdf.queryExecution().analyzed().toString()
    assert hint in staging.small_or_shuffled(rows.where("id > 0"))._jdf.queryExecution().analyzed().toString()


def test_rows_without_a_match_stay_out_of_joins(monkeypatch, spark):
    docs = spark.createDataFrame([(1, "a"), (None, "b"), (None, None), (4, "d")], "doc_id long, text string")
    wanted = docs.where("text = 'b' or text is null")

    def texts():
        return [sorted(str(r.text) for r in part.collect()) for part in staging.split_by_key(docs, wanted, ["doc_id", "text"])]

    assert texts() == [["None", "b"], ["a", "d"]]
    monkeypatch.setattr(staging, "FILTER_ROWS", 1)
    assert texts() == [["None", "a", "b", "d"], []]


def test_common_lines_match_reference_sql(spark, docs, rows):
    ids = docs.where("doc_id is not null")
    documents = ids.select("doc_id", "text").toPandas()
    con = duckdb.connect()
    con.register("documents", documents)
    with open(line_dedup.__file__.replace(".py", ".sql"), encoding="utf-8") as file:
        expected = {tuple(r) for r in con.execute(file.read()).fetchall()}
    found = line_dedup.without_common_lines(ids).collect()
    assert {(r.doc_id, r.n_lines, r.n_dropped, hashlib.sha256(r.text.encode()).hexdigest()) for r in found} == expected
    assert sum(r.n_dropped for r in found) == 24


@pytest.mark.parametrize("together", [4000, 2])
def test_repeated_passages(monkeypatch, docs, rows, together):
    monkeypatch.setattr(repeated_passages, "TOGETHER", together)
    texts, seen = [(r[1] or "").encode() for r in rows], defaultdict(int)
    for text in texts:
        for i in range(len(text) - 199):
            seen[text[i:i + 200]] += 1
    expected = set()
    for row, text in zip(rows, texts):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                gone[i:i + 200] = True
        spans = int((np.diff(np.concatenate([[False], gone]).astype(int)) == 1).sum())
        expected.add((row[0], len(text), int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()))
    found = repeated_passages.without_repeated_passages(docs).collect()
    assert {(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected


def test_suffix_arrays():
    text = ("abab" * 40 + "banana" * 3 + "abab" * 30).encode()
    keys = suffix_arrays.words(np.frombuffer(text, np.uint8))
    order = suffix_arrays.suffix_order(keys)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    shared = suffix_arrays.common_prefixes(keys, order, 1000)
    for a, b, n in zip(order, order[1:], shared[1:]):
        assert text[a:a + n] == text[b:b + n] and text[a + n:a + n + 1] != text[b + n:b + n + 1]


def test_word_tokens_equal_the_library():
    encoder = word_tokens.tokenizer(word_tokens.vocabulary())
    rng = random.Random(3)
    texts = ["", None, " ", "Don't STOP 12 it's", "<|endoftext|> x", "日本 İ ß é", "y" * 200]
    texts += ["".join(rng.choice("abcDE'stll re12,.é\n日<|") for _ in range(50)) for _ in range(500)]
    expected = [encoder.library.encode(t or "", add_special_tokens=False).ids for t in texts]
    found = []
    for _, _, ids, counts in encoder.encode(pa.array(texts, pa.string())):
        found += [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert found == expected


@pytest.mark.parametrize("remembered", [1 << 17, 4])
def test_words_of_earlier_batches_are_not_encoded_again(monkeypatch, remembered):
    monkeypatch.setattr(word_tokens, "_REMEMBERED", remembered)
    fast, encoded = word_tokens.WordTokenizer(word_tokens.vocabulary()), []
    encode = fast._words
    monkeypatch.setattr(fast, "_words", lambda words: encoded.append(words.to_pylist()) or encode(words))
    for text in ("one two three", "two four 東京 three", "four", "", "five one four's"):
        ids = [i for _, _, ids, _ in fast.encode(pa.array([text])) for i in ids.tolist()]
        assert ids == fast.library.encode(text, add_special_tokens=False).ids
    assert encoded[:2] == [["one", "two", "three"], ["four", "東京"]]


def test_sentence_pieces_equal_the_library():
    rng = random.Random(3)
    texts = ["", " ", " a  b ", "\n\n x", "日本語 😀", "z" * 100]
    texts += ["".join(rng.choice("the inaeo  ,.\n1é日r") for _ in range(50)) for _ in range(300)]
    merges = sentence_pieces.piece_model()
    encoder = sentence_pieces.PieceEncoder(merges)
    ids = encoder.encode(pa.array(texts))
    assert ids.to_pylist() == sentencepiece.SentencePieceProcessor(model_proto=merges).encode(texts)
    assert encoder.decode(ids).to_pylist() == texts
    model = sentence_pieces.model_format.ModelProto.FromString(merges)
    model.trainer_spec.model_type = 1
    unigram = model.SerializeToString()
    ids = sentence_pieces.PieceEncoder(unigram).encode(pa.array(texts)).to_pylist()
    library = sentencepiece.SentencePieceProcessor(model_proto=unigram)
    scores = [p.score for p in model.pieces]
    # Paths of equal score may differ, and the library adds scores in single precision.
    for own, other in zip(ids, library.encode(texts)):
        assert sum(scores[i] for i in own) >= sum(scores[i] for i in other)


def test_personal_data(spark):
    # Made-up personal data.
    text = "Mail a.b@c.example, card 4111 1111 1111 1111, IBAN GB82 WEST 1234 5698 7654 32, ssn 078-05-1120, +44 20 7946 0958 or 10.0.0.300"
    spans = personal_data.personal_spans(text)
    assert [(s.kind, text[s.start:s.end]) for s in spans] == [
        ("email", "a.b@c.example"), ("card", "4111 1111 1111 1111"), ("iban", "GB82 WEST 1234 5698 7654 32"),
        ("identity", "078-05-1120"), ("phone", "+44 20 7946 0958")]
    assert personal_data.personal_spans("part 078-05-1120 of 4111 1111 1111 1112") == []
    docs = spark.createDataFrame([(1, text, 5), (2, None, None), (3, "clean", 5)], "doc_id long, text string, n_chars long")
    masked = {r.doc_id: r.text for r in personal_data.without_personal_data(docs).collect()}
    assert masked[1].startswith("Mail [EMAIL], card [CARD], IBAN [IBAN]") and (masked[2], masked[3]) == (None, "clean")


def test_packing_is_gapless_and_close_to_the_least(docs, rows):
    content = word_tokens.vocabulary()
    placed = packing.packed_documents(docs.where("doc_id is not null"), content).collect()
    assert len({(r.doc_id, r.piece) for r in placed}) == len(placed)
    sequences = defaultdict(list)
    for r in placed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= packing.CONTEXT
    assert len(sequences) <= -(-sum(r.length for r in placed) // packing.CONTEXT) + 1


def test_packed_sequences_hold_all_tokens(docs, rows):
    content = word_tokens.vocabulary()
    library = Tokenizer.from_str(content)
    found = defaultdict(list)
    for r in packing.packed_documents(docs.where("doc_id is not null"), content).collect():
        assert len(r.ids) == 4 * r.length and r.ids_crc32 == zlib.crc32(r.ids)
        found[r.doc_id].append((r.start, r.ids))
    for doc_id, text, *_ in rows[:-1]:
        ids = np.frombuffer(b"".join(ids for _, ids in sorted(found.pop(doc_id))), "<u4")
        assert ids.tolist() == [*library.encode(text or "", add_special_tokens=False).ids, packing.END]
    assert not found


def test_packing_plan_uses_every_piece():
    rng = random.Random(1)
    for context, most in ((10, 10), (100, 60), (2048, 2048)):
        lengths = defaultdict(int)
        for _ in range(500):
            lengths[rng.randint(1, most)] += 1
        used = defaultdict(int)
        for times, members in packing.plan_sequences(lengths, context):
            assert sum(members) <= context
            for m in members:
                used[m] += times
        assert used == lengths


def test_length_table(spark):
    lengths = [0, 3, 3, 5000, 9000]
    found = token_counts.length_table(spark.createDataFrame([(n,) for n in lengths], "length long")).collect()
    for r in found:
        assert r.documents_from == sum(n >= r.length for n in lengths)
        assert r.tokens_from == sum(n for n in lengths if n >= r.length)
        assert r.tokens_kept == sum(min(n, r.length) for n in lengths)
        assert r.share_whole == sum(n <= r.length for n in lengths) / len(lengths)


def test_language_on_held_out_texts(spark, sf001):
    found = language_id.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    held = found.where("held_out").select("lang", "lang_pred").collect()
    assert len(held) > 200 and sum(r.lang == r.lang_pred for r in held) >= 0.98 * len(held)


def test_texts_without_language(spark, docs):
    odd = spark.createDataFrame([(1, None, None), (2, "12 !", "en"), (3, "hello there", None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in language_id.in_known_language(odd).collect()} <= {3}
    assert language_id.in_known_language(odd.limit(0)).count() == 0


def test_rare_languages_are_learned_at_any_size(spark):
    # Made-up documents: one common language, one with three documents, and texts in a script that no label covers.
    common = spark.range(30_000).selectExpr("id AS doc_id", "concat('the weather of day ', id, ' was fine') AS text", "'en' AS lang")
    greek = [(-i, "ο καιρός ήταν καλός σήμερα " * i, "el") for i in (1, 2, 3)]
    rng = random.Random(2)
    other = [(-100 - i, "".join(rng.choice("กขคงจฉชซญดตถทธนบปผพฟมยรลวสหอ ") for _ in range(3000)), None) for i in range(40)]
    docs = common.unionByName(spark.createDataFrame(greek + other, "doc_id long, text string, lang string"))
    filters = language_id.learn_languages(docs, fit_documents=300)
    assert filters.languages == ["el", "en"] and filters.usual == "en"
    left = {r.doc_id: r.lang for r in language_id.in_known_language(docs).where("doc_id < 0").collect()}
    assert left == {-1: "el", -2: "el", -3: "el"}


def test_more_languages_than_bits_in_a_word(spark):
    # Made-up languages, each with words of its own.
    rng = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyz"
    own = {f"l{i:02}": ["".join(rng.choice(letters) for _ in range(7)) for _ in range(30)] for i in range(70)}
    rows = [(" ".join(rng.choices(vocabulary, k=40)), lang) for lang, vocabulary in own.items() for _ in range(4)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string")
    filters = language_id.learn_languages(docs)
    found = docs.select("lang", language_id.predicted_language(filters, docs.text).alias("found")).collect()
    assert filters.languages == sorted(own) and all(r.lang == r.found.lang and r.found.score > 0.9 for r in found)
