"""Each corpus operator against a plain version, on small rows built here.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm import (
    components,
    knn_join,
    language_id,
    line_dedup,
    ngram_join,
    packing,
    piece_codec,
    quality_classifier,
    quality_rules,
    sharding,
    substring_dedup,
)
from encore.llm.storage import stored

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, lang string, source string, score string, kept_text string, shard int"


def fold_case(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Random texts with copies, near copies, shared lines and passages, and odd ones."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(400)]

    def words(n: int) -> list[str]:
        return rng.choices(vocabulary, k=n)

    passage, line = " ".join(words(70)), " ".join(words(15)) + " an ending long enough to count"
    found: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "Ab c", 4: "ab C", 5: "  double  spaces \n \n end ", 6: "▁ mark", 7: "x" * 3000}
    for i in range(10, 90):
        own = words(rng.choice([8, 30, 120, 400]))
        if i % 7 == 0:
            own[len(own) // 2 : len(own) // 2] = [passage]
        text = " ".join(own)
        if i % 5 == 0:
            text += "\n\t" + (line.upper() if i % 2 else line) + " \nlast"
        found[i] = text
    base = words(150)
    for i in range(90, 130):
        near = list(base)
        for _ in range(i % 9):
            near[rng.randrange(len(near))] = rng.choice(vocabulary)
        found[i] = " ".join(near)
    found[130], found[131] = found[20], " ".join(words(20_000))
    return found


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None if i % 11 == 0 else "la", None if i % 13 == 0 else f"s{i % 3}", "extra", "clash", 9) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_lines(documents, texts):
    keys = defaultdict(set)

    def key(line):
        return fold_case(line.strip(line_dedup.STRIPPED))

    for i, text in texts.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                keys[key(line)].add(i)
    expected, dropped = {}, 0
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(keys[key(x)]) < 5 or max(keys[key(x)]) == i]
        expected[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
        dropped += len(lines) - len(kept)
    rows = line_dedup.dedup_lines(documents).collect()
    assert dropped > 5
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in rows} == expected
    assert {r.score for r in rows} == {"extra"}


def test_line_references_are_reversible(documents):
    some, more = documents.where("doc_id < 60"), documents.where("doc_id >= 60")
    before = line_dedup.line_references(some).distinct()
    after = line_dedup.delete_documents(line_dedup.add_documents(before, more), more)
    assert sorted(after.collect()) == sorted(before.collect())


def test_cuckoo_filter():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 1 << 63, 3000).astype(np.uint64)
    built = line_dedup.CuckooFilter.of(keys[:2000])
    assert built.contains(keys[:2000]).all()
    assert built.contains(keys[2000:]).mean() < 0.02
    changed = line_dedup.CuckooFilter.from_bytes(line_dedup.update_filter(built.to_bytes(), keys[2000:2100], keys[:1000]))
    assert changed.contains(keys[1000:2100]).all()
    assert changed.contains(keys[:1000]).mean() < 0.02


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80), (2, 60)])
def test_near_duplicates(documents, texts, size, percent):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(fold_case(text or ""))
        sets[i] = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    lead = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and lead[i] != lead[j]:
                low, high = sorted((lead[i], lead[j]))
                lead = {k: low if v == high else v for k, v in lead.items()}
    rows = ngram_join.near_duplicate_groups(documents, size, percent).collect()
    assert len({v for v in lead.values()}) < len(lead) - 10
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), lead[i]) for i in sets}


@pytest.mark.parametrize("percent", [80, 85])
def test_only_like_sets_share_signatures(percent):
    """Linked sets share as many signatures as they say, unrelated ones none."""
    rng = np.random.default_rng(5)
    none = np.zeros(0, dtype=np.uint64)
    given = []
    for n in [*range(6, 60), *range(60, 900, 20)]:
        own = np.unique(rng.integers(0, 1 << 64, n, dtype=np.uint64))
        given.append(ngram_join.signatures(own, percent, none))
        like = np.sort(rng.permutation(own)[: -(-n * percent // 100)])
        both = np.intersect1d(given[-1], ngram_join.signatures(like, percent, none))
        assert len(both) >= (both & 255).min()
    _, times = np.unique(np.concatenate([np.unique(marks) for marks in given]), return_counts=True)
    assert (times > 1).sum() == 0


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, 3), (3, 7), (5, 5)]
    found = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 100 for i in range(100, 161)} | {3: 3, 7: 3}
    assert len(found) == 63


@pytest.mark.parametrize("crowded", [5000, 2])
def test_passages(documents, texts, monkeypatch, crowded):
    monkeypatch.setattr(substring_dedup, "CROWDED_DOCUMENTS", crowded)
    first, expected = {}, {}
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k : k + 50]), i)
    for i, own in words.items():
        covered = {p for k in range(len(own) - 49) if first[tuple(own[k : k + 50])] < i for p in range(k, k + 50)}
        expected[i] = (len(own), len(covered), " ".join(w for p, w in enumerate(own) if p not in covered))
    rows = substring_dedup.remove_repeated_passages(documents).collect()
    assert sum(n for _, n, _ in expected.values()) > 500
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows} == expected
    spaced = {r.doc_id: r.kept_text for r in substring_dedup.remove_repeated_passages(documents, spacing=True).collect()}
    for i, (_, removed, kept) in expected.items():
        assert WORD.findall(spaced[i]) == WORD.findall(kept)
        assert removed or spaced[i] == (texts[i] or "")


def test_pieces_match_the_library(documents, texts):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=piece_codec.default_model())
    rows = {r.doc_id: r for r in piece_codec.round_trip_digests(documents).collect()}
    encoded = {r.doc_id: r for r in piece_codec.encode_documents(documents).collect()}
    for i, text in texts.items():
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert (encoded[i].ids, rows[i].n_tokens) == (ids, len(ids))
        assert rows[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
        raw = (text or "").encode()
        parts = [raw[a:b] for a, b in zip(encoded[i].starts, encoded[i].ends, strict=True)]
        assert b"".join(parts) == raw
        for part, piece in zip(parts, map(library.id_to_piece, ids), strict=True):
            assert piece.startswith("<") or part.decode().replace("▁", " ") in (piece.replace("▁", " "), piece.replace("▁", " ")[1:])


def test_character_map_matches_the_library():
    from sentencepiece import SentencePieceNormalizer, sentencepiece_model_pb2

    library = SentencePieceNormalizer(rule_name="nfkc", add_dummy_prefix=False, escape_whitespaces=False, remove_extra_whitespaces=False)
    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(library.serialized_model_proto())
    rules = piece_codec.CharacterMap(model.normalizer_spec.precompiled_charsmap)
    for text in ("plain", "ﬁne ① ２ Å é ㍿ 漢字 🙂", "ｶﾞ half", ""):
        out, sources = rules.apply(text.encode())
        assert out.decode() == library.normalize(text)
        assert len(sources) == len(out) + 1 and sources[-1] == len(text.encode())
        assert all(a <= b for a, b in pairwise(sources))


def test_packing(documents, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(packing.default_tokenizer())
    ids = {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, packing.SEPARATOR_ID], "<u4") for i, t in texts.items()}
    rows = packing.pack_documents(documents.coalesce(1), with_ids=True).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.ids == ids[r.doc_id][r.start : r.start + r.length].tobytes()
        assert (r.ids_crc32, r.doc_tokens) == (zlib.crc32(r.ids), len(ids[r.doc_id]))
        by_document[r.doc_id].append((r.start, r.length))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for pieces in [*by_document.values(), *by_sequence.values()]:
        assert [a for a, _ in sorted(pieces)] == [0, *np.cumsum([n for _, n in sorted(pieces)])[:-1]]
    assert {i: sum(n for _, n in p) for i, p in by_document.items()} == {i: len(x) for i, x in ids.items()}
    assert sorted(sum(n for _, n in p) for p in by_sequence.values())[1:] == [packing.WINDOW_TOKENS] * (len(by_sequence) - 1)


def test_packing_joins_like_documents():
    rng = np.random.default_rng(2)
    rests = [np.concatenate((rng.integers(0, 50, 80), rng.integers(100 * (i % 4 + 1), 100 * (i % 4 + 1) + 30, 20))) for i in range(80)]
    rests = [r.astype("<u2") for r in rests]
    frequency = np.bincount(np.concatenate([np.unique(r) for r in rests]), minlength=1 << 16)
    idf = np.log1p((80 - frequency + 0.5) / (frequency + 0.5))
    shard = packing.IndexShard(packing.weigh_tokens(np.concatenate(rests), np.arange(81) * 100, idf, 100.0))
    # Scores of the index, its frequent tokens as a matrix included, against the formula.
    plain = [sum(idf[t] * n * 2.2 / (n + 1.2) for t, n in Counter(r.tolist()).items() if t in rests[3]) for r in rests]
    assert np.allclose(shard.scores(np.array([5, 3]))[1], plain, rtol=1e-4)
    windows = list(packing._fill(shard, np.full(80, 100), 500))
    assert all(len({i % 4 for i, *_ in w}) == 1 for w in windows)


def test_packing_finds_neighbours_in_all_parts_of_the_table(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_TOKENS", 12_000)  # a subject has some 8,000
    monkeypatch.setattr(packing, "REST_TOKENS", 0)
    rng = random.Random(8)
    # Twelve subjects with words of their own, dealt out so that like documents lie far apart.
    subjects = [["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(60)] for _ in range(12)]
    rows = [(i, " ".join(rng.choices(subjects[i % 12], k=rng.randint(20, 60)))) for i in range(600)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(6, "doc_id")

    tokenized = stored(packing.tokenize(documents), "tokens")
    tokens = {r.row: np.frombuffer(r.ids, "<u2") for r in tokenized.collect()}
    count, mean = len(tokens), np.mean([len(x) for x in tokens.values()])
    frequency = np.bincount(np.concatenate([np.unique(x) for x in tokens.values()]), minlength=1 << 16)
    idf = np.log1p((count - frequency + 0.5) / (frequency + 0.5))
    dealt, shards = packing.deal_rests(packing.index_rests(tokenized, count, idf, mean))
    shard = {r.row: r.shard for r in dealt.select("row", "shard").collect()}
    assert shards > 5 and len(shard) == count
    times = {row: Counter(x.tolist()) for row, x in tokens.items()}
    shares = []
    for seed in sorted(times)[::10]:
        scores = {
            row: sum(idf[t] * own[t] * 2.2 / (own[t] + 1.2 * (0.25 + 0.75 * own.total() / mean)) for t in times[seed] if t in own)
            for row, own in times.items()
            if row != seed
        }
        shares.append(sum(shard[row] == shard[seed] for row in sorted(scores, key=scores.get)[-10:]) / 10)
    assert len(shares) > 50 and np.mean(shares) >= 0.9

    windows = defaultdict(list)
    for r in packing.pack_documents(documents, window=1000).collect():
        windows[r.sequence_id].append((r.doc_id % 12, r.length))
    sizes = sorted(sum(n for _, n in w) for w in windows.values())
    assert sum(sizes) == sum(len(x) for x in tokens.values()) and set(sizes[1:]) == {1000}
    same = sum(n for w in windows.values() for subject, n in w if subject == w[0][0])
    assert same > 0.8 * sum(sizes)


def test_index_shards_hold_no_more_than_their_size():
    held = Counter()
    for _, _, shard, several in packing.plan_shards([(leaf, 0, 300) for leaf in range(50)], 1000):
        held[shard] += 300
        assert several == 1
    assert max(held.values()) <= 1000 and len(held) == 17


def test_shards(documents, texts):
    rows = sharding.assign_shards(sharding.measure(documents), 7).collect()
    shards = defaultdict(list)
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(raw) + 16, zlib.crc32(raw))
        shards[r.shard].append(r.slot)
    assert sorted(shards) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_steps_to_neighbours(spark, dimensions, bits):
    axes = [f"cast((id div {1 << bits * d}) % {1 << bits} as long)" for d in range(dimensions)]
    points = spark.range(1 << dimensions * bits).selectExpr(f"array({', '.join(axes)}) as point")
    rows = points.withColumn("place", sharding.hilbert_index("point", dimensions, bits)).orderBy("place").collect()
    assert [r.place for r in rows] == list(range(len(rows)))
    assert all(sum(abs(x - y) for x, y in zip(a.point, b.point, strict=True)) == 1 for a, b in pairwise(rows))


def test_nearest(spark, monkeypatch):
    monkeypatch.setattr(knn_join, "BLOCK_ROWS", 40)
    monkeypatch.setattr(knn_join, "QUERY_BLOCK_ROWS", 3)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    vectors = {i: [float(np.float32(x)) for x in centres[i % 6] + 0.2 * rng.normal(size=8)] for i in range(400)}
    vectors |= {i: vectors[1] for i in range(400, 500)}  # a very common vector
    odd = [(900, None), (901, [None] + [0.0] * 7), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (None, vectors[3])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>")
    rows = knn_join.nearest_by_product(table.where("vec_id % 20 = 0"), table).collect()
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors.items()}
    expected = []
    for q in range(0, 500, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in rows) == expected


def test_counts_of_quality_rules(documents, texts, spark):
    extra = {500: "one two three four five\nsame line here\nsame line here\none two three four five # | *", 501: "\n\n\n"}
    given = documents.select("doc_id", "text").union(spark.createDataFrame(list(extra.items()), "doc_id long, text string"))
    rows = quality_rules.judge_documents(given, None).collect()
    for r in rows:
        text = (texts | extra)[r.doc_id] or ""
        words, lines, seen, again = WORD.findall(text), text.split("\n"), set(), 0
        for line in lines:
            again += bool(WORD.search(line)) and line in seen
            seen.add(line)
        times = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeated = {p for k in range(len(words) - 4) if times[tuple(words[k : k + 5])] > 1 for p in range(k, k + 5)}
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        counts = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), again, len(repeated), failed)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == counts
        assert r.kept == (not failed)


def test_viterbi_is_the_best_sequence():
    rng = np.random.default_rng(4)
    for _ in range(30):
        evidence, moves = rng.normal(size=7), rng.normal(size=(2, 2))
        best = max(
            (tuple(n >> i & 1 for i in range(7)) for n in range(128)),
            key=lambda s: sum(e for e, x in zip(evidence, s, strict=True) if x) + sum(moves[a, b] for a, b in pairwise(s)),
        )
        assert tuple(quality_rules.viterbi(evidence, moves)) == best


OPERATORS = {
    "lines": line_dedup.dedup_lines,
    "near copies": ngram_join.near_duplicate_groups,
    "passages": substring_dedup.remove_repeated_passages,
    "pieces": piece_codec.round_trip_digests,
    "packing": packing.pack_documents,
    "shards": lambda d: sharding.assign_shards(sharding.measure(d)),
    "rules": lambda d: quality_rules.judge_documents(d, quality_rules.train(d, d.selectExpr("doc_id", "1 as quality"))),
    "quality": lambda d: quality_classifier.score_documents(d, quality_classifier.train(d, d.selectExpr("doc_id", "1 as quality"))),
    "language": lambda d: language_id.identify(d, language_id.train(d)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_odd_rows(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).count() == 0
    odd = [(None,) * 7, (1, None, None, None, None, None, None), (2, "", "", "", "", "", 0), (2, "", "", "", "", "", 0), (2, "other words", "x", "y", "", "", 1)]
    rows = OPERATORS[name](spark.createDataFrame(odd, SCHEMA)).collect()
    assert sorted(str(r.doc_id) for r in rows) == ["1", "2", "2", "2", "None"]


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.01"
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def test_held_out_languages(tables):
    documents = tables[0].where("lang is not null")
    test = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = language_id.identify(documents.where(test), language_id.train(documents.where(~test))).join(documents, "doc_id")
    right, count = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert count > 100 and right > 0.97


def test_held_out_quality(tables):
    documents, labels = tables
    test = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    model = quality_classifier.train(documents, labels.where(~test))
    judged = quality_rules.judge_documents(documents, quality_rules.train(documents, labels.where(~test))).where("not base_failed")
    scored = quality_classifier.score_documents(documents.select("doc_id", "text"), model)
    accepted = (F.col("score") >= quality_classifier.ACCEPTED_SCORE).cast("int")
    for found, verdict in ((scored, accepted), (judged, F.col("kept").cast("int"))):
        rated = found.join(labels.where(test & F.col("quality").isNotNull()), "doc_id")
        assert rated.agg(F.avg((verdict == F.col("quality")).cast("int"))).first()[0] > 0.95


def test_quality_sample_leaves_out_rows_without_an_id(spark):
    rows = [(None, f"text {i}") for i in range(50)] + [(i, f"text {i}") for i in range(20)]
    assert len(quality_classifier._sample(spark.createDataFrame(rows, "doc_id long, text string"), 20)) == 20
