"""Spelling variants, tokenizer alignment and embedding near copies against plain versions.

All texts and vectors are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from encore.llm import lattice_dedup, packing, piece_codec, spelling_variants, token_alignment

ODD_TEXTS = [None, "", " ", "a", "\n\t ", "▁ mark", "<|endoftext|> and <s>", "é" * 7, "日本語 text", "x" * 3000, "  double  spaces \n end "]


def documents_of(spark, texts):
    rows = [(i, t, "clash", 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, word string, n int").repartition(3)


# Spelling variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[at:] == b[at + 1 :] or a[at + 1 :] == b[at + 1 :]


def test_spelling_variants(spark):
    rng = random.Random(5)
    stems = ["".join(rng.choices("abcdeéÉ", k=rng.randint(6, 11))) for _ in range(60)] + ["ö" * 4000]
    words = ["quantity"] * 300 + ["quantitz"] * 25 + ["quantztz"] * 2  # a chain of forms
    for stem in stems:
        words += [stem] * rng.choice([2, 25, 300])
        for _ in range(6):
            at = rng.randrange(len(stem))
            words += [stem[:at] + rng.choice(["", "x", stem[at] + "y"]) + stem[at + 1 :]] * rng.choice([1, 2, 25])
    rng.shuffle(words)
    texts = [" ".join(words[i : i + 200]).title() if i % 400 else "-".join(words[i : i + 200]) for i in range(0, len(words), 200)] + ODD_TEXTS
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [o for o in counts if abs(len(o) - len(w)) < 2 and one_edit(w, o)] for w in counts}
    best = {w: min(found, key=lambda o: (-counts[o], o)) for w, found in near.items() if found}
    form = {w: b for w, b in best.items() if counts[b] >= 10 * counts[w]}

    def root(word):
        while word in form:
            word = form[word]
        return word

    expected = {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert len(form) > 20
    assert any(f in form for f in form.values())
    assert {tuple(r) for r in spelling_variants.spelling_variants(documents_of(spark, texts)).collect()} == expected


def test_no_words(spark):
    assert spelling_variants.spelling_variants(documents_of(spark, ODD_TEXTS[:5])).count() == 0
    assert spelling_variants.spelling_variants(documents_of(spark, ODD_TEXTS).limit(0)).count() == 0


# Tokenizer alignment


@pytest.mark.parametrize("kind", ["end", "group", "overlap"])
def test_links_of_tokens(kind):
    rng = np.random.default_rng(2)
    for size in (1, 2, 30, 200):
        a, b = (np.unique(np.append(rng.integers(1, size + 1, size // 3), size)) for _ in range(2))
        cuts = sorted(set(a) & set(b))
        spans_a, spans_b = ([(int(s), int(e)) for s, e in zip([0, *x], x, strict=False)] for x in (a, b))

        def linked(x, y, cuts=cuts):
            if kind == "end":
                return x[1] == y[1]
            if kind == "overlap":
                return max(x[0], y[0]) < min(x[1], y[1])
            return np.searchsorted(cuts, x[1]) == np.searchsorted(cuts, y[1])

        expected = [(i, j) for i, x in enumerate(spans_a) for j, y in enumerate(spans_b) if linked(x, y)]
        assert list(zip(*map(list, token_alignment.links(a, b, kind)), strict=True)) == expected


@pytest.mark.parametrize("frequent", [1 << 20, 50, 1])
def test_alignment_of_documents(spark, monkeypatch, frequent):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
    rng = random.Random(4)
    texts = ODD_TEXTS + [" ".join(rng.choices(["an", "answer", "Größe", "niño", "1999", "->", "\n"], k=60)) for _ in range(30)]
    bytewise, pieces = Tokenizer.from_file(packing.default_tokenizer()), SentencePieceProcessor(model_file=piece_codec.default_model())
    bytewise.encode_special_tokens = True
    encoding = packing.tokenizer_of(open(packing.default_tokenizer(), "rb").read()).encoding
    found, counts = {}, Counter()
    for i, text in enumerate(texts):
        a, b = bytewise.encode(" " + (text or ""), add_special_tokens=False).ids, pieces.encode(text or "")
        spelled_b = [bytes([int(p[3:5], 16)]) if pieces.is_byte(k) else p.replace("▁", " ").encode() for k in b for p in [pieces.id_to_piece(k)]]
        if not text or b"".join(spelled_b) != b" " + text.encode():
            found[i] = None
            continue
        ends_a, ends_b = np.cumsum([len(encoding.decode_single_token_bytes(k)) for k in a]).tolist(), np.cumsum([len(p) for p in spelled_b]).tolist()
        groups, links, at_a, at_b = [], [], 0, 0
        for cut in sorted(set(ends_a) & set(ends_b)):
            to_a, to_b = ends_a.index(cut) + 1, ends_b.index(cut) + 1
            groups.append(",".join(map(str, a[at_a:to_a])) + "|" + ",".join(map(str, b[at_b:to_b])))
            links.append((a[to_a - 1], b[to_b - 1]))
            at_a, at_b = to_a, to_b
        counts.update(links)
        found[i] = len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()
    highest = defaultdict(int)
    for (_, piece), n in counts.items():
        highest[piece] = max(highest[piece], n)
    expected = {
        (i, 0, 0, 0, 0, 0, 0, "") if f is None else (i, f[0], f[1], len(f[2]), len(f[2]), sum(counts[x] == highest[x[1]] for x in f[2]), sum(counts[x] for x in f[2]), f[3])
        for i, f in found.items()
    }
    assert found[5] is None
    assert {tuple(r) for r in token_alignment.align_documents(documents_of(spark, texts)).collect()} == expected


def test_alignment_of_empty_table(spark):
    assert token_alignment.align_documents(documents_of(spark, ODD_TEXTS).limit(0)).count() == 0


def test_long_white_space_is_tokenized():
    tokenizer = packing.tokenizer_of(open(packing.default_tokenizer(), "rb").read())
    text = "a" + " " * 1_000_000 + "b"
    assert tokenizer.encoding.decode(tokenizer.ids(text).tolist()) == text


# Near copies among embeddings


def near_vectors(seed: int = 0, width: int = 48):
    """Lone vectors, pairs of which many are close to the limit, and a large cluster."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(400):
        x = rng.normal(size=width)
        for _ in range(rng.integers(1, 3) if i else 150):
            away = rng.normal(size=width)
            away -= away @ x * x / (x @ x)
            cosine = rng.uniform(0.977, 0.999)
            rows.append((x * cosine / np.linalg.norm(x) + away * np.sqrt(1 - cosine**2) / np.linalg.norm(away), i % 3))
        rows.append((x, i % 3))
    rows += rows[:40]
    order = rng.permutation(len(rows))
    return [(int(n), rows[i][0].astype(np.float32).tolist(), int(rows[i][1])) for n, i in enumerate(order)]


@pytest.mark.parametrize("block_rows", [2000, 40])
def test_near_copies_of_vectors(spark, monkeypatch, block_rows):
    monkeypatch.setattr(lattice_dedup, "BLOCK_ROWS", block_rows)
    rows = near_vectors()
    lone = [(9000, None, 1), (9001, [0.0] * 48, 1), (9002, [float("nan")] * 48, 1), (9003, [None] * 48, 1), (9004, rows[0][1], None), (9005, [1.0, 2.0], 1), (9006, [], 1)]
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    x = np.array([r[1] for r in rows], dtype=np.float64)
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = (x @ x.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    component = ids.copy()
    while True:
        lowest = np.minimum(component, np.where(near, component, len(ids)).min(axis=1))
        if (lowest == component).all():
            break
        component = lowest
    expected = {(int(i), int(n), int(c), bool(i == c)) for i, n, c in zip(ids, near.sum(axis=1), component, strict=True)}
    expected |= {(r[0], 0, r[0], True) for r in lone}
    vectors = spark.createDataFrame([(*r, 7) for r in rows + lone], "vec_id long, embedding array<float>, label int, copies int")
    assert near.sum() > 1000
    assert {tuple(r) for r in lattice_dedup.near_vector_groups(vectors).collect()} == expected
    assert lattice_dedup.near_vector_groups(vectors.limit(0)).count() == 0


def test_lattice_points():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 8)) * 2
    points, steps = lattice_dedup.nearest_lattice_point(x), lattice_dedup.shortest_vectors()
    assert len(np.unique(steps, axis=0)) == 240
    assert ((points * 2) % 2 == (points[:, :1] * 2) % 2).all()
    assert (points.sum(axis=1) % 2 == 0).all()
    # No neighbour is closer, and no point of the lattice is further than 1 from all of them.
    away = ((x - points) ** 2).sum(axis=1)
    assert (away[:, None] <= ((x[:, None] - points[:, None] - steps) ** 2).sum(axis=2) + 1e-9).all()
    assert away.max() <= 1 + 1e-9
