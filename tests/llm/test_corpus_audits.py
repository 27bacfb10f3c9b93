"""Whitening, personal data and source divergence against brute force and held-out labels, with odd rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from vidstar.llm import personal_data, source_divergence, whitening
from vidstar.llm.spectral import leading_components


@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_components_equal_a_library_decomposition(size):
    made = np.random.default_rng(size)
    for matrix in (made.standard_normal((3 * size, size)), made.standard_normal((3 * size, size)) * np.exp(-np.arange(size)), np.zeros((2, size))):
        matrix = matrix.T @ matrix
        values, vectors = leading_components(matrix, 5)
        assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:5], abs=1e-12 * (1 + values[0]))
        assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13
        assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * (1 + values[0])


def test_whitened_vectors_equal_brute_force(spark):
    made = np.random.default_rng(5).standard_normal((300, 12)) * np.linspace(0.1, 2, 12)
    rows = [(i, v.tolist(), i, "x") for i, v in enumerate(made)] + [(7, made[7].tolist(), 0, None), (None, made[8].tolist(), 0, None)]
    odd = [None, [], [1.0] * 3, [None] * 12, [float("nan")] + [0.0] * 11, [float("inf")] * 12]
    df = spark.createDataFrame(rows + [(900 + i, v, 0, "") for i, v in enumerate(odd)], "vec_id long, embedding array<double>, n long, component string")
    found = defaultdict(list)
    for r in whitening.whiten(df.repartition(4)).collect():
        found[r.vec_id, r.component].append(r)
    x = np.floor(1024 * np.array([v for _, v, _, _ in rows])) + 100_000
    centred, n = x - x.mean(axis=0), len(x)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == 8 * 301
    for k in range(8):
        expected = centred @ vectors[:, -1 - k] / np.sqrt(values[-1 - k])
        sign = np.sign(expected[0] * found[0, k + 1][0].whitened)
        for i, (key, *_) in enumerate(rows):
            got = found[key, k + 1]
            assert len(got) == 1 + (key == 7) and got[0].n == n
            assert got[0].whitened == pytest.approx(sign * expected[i], abs=1e-9)
            assert got[0].deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], x.sum(axis=0)))
            assert got[0].explained == pytest.approx(values[-1 - k] / values.sum()) and got[0].identity_error < 1e-10


def test_vectors_without_variance_or_without_rows(spark):
    schema = "vec_id long, embedding array<float>"
    found = whitening.whiten(spark.createDataFrame([(1, [0.5, 0.25]), (2, [0.5, 0.25])], schema)).collect()
    assert [(r.whitened, r.explained, r.deviation, r.identity_error) for r in found] == [(None, 0, 0, 0)] * 4
    for rows in ([], [(1, None), (2, [])]):
        empty = whitening.whiten(spark.createDataFrame(rows, schema))
        assert empty.count() == 0 and empty.dtypes == whitening.whiten(spark.createDataFrame([(1, [0.5])], schema)).dtypes


def plain_spans(text):
    """The strict patterns as they read, one match after the other."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 16 <= len(digits) <= 19 and sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0:
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]


def test_strict_spans_equal_the_plain_patterns():
    made = random.Random(3)
    for alphabet, longest in (("a1@..-+ _5(4%é", 30), ("0123456789 -.+", 45)):
        for _ in range(20_000):
            text = "".join(made.choices(alphabet, k=made.randint(0, longest)))
            assert [tuple(s) for s in personal_data.strict_spans(text)] == plain_spans(text)


def test_learned_spans_find_held_out_cases(spark):
    # Made-up people, keys and numbers; the classifier never sees which lines are private.
    made = random.Random(1)
    hexes = lambda k: "".join(made.choices("0123456789abcdef", k=k))
    rows, private = [], {}
    for i in range(600):
        name = f"{made.choice(sorted(personal_data.FIRST_NAMES))} {made.choice(['Morel', 'Keller', 'Vance', 'Ortega'])}"
        text, kind = [
            (f"my name is {name} and", "name"), (f'the token = "{hexes(40)}" works', "secret"), (f"call account {made.randint(100, 999)}-22-{made.randint(1000, 9999)} now", "number"),
            (f"see commit {'/'.join(hexes(9) for _ in range(4))} there", None), (f"isbn {made.randint(10**9, 10**10 - 1)} of the book", None), ("The Long Road. New Words", None),
        ][i % 6]
        rows.append((i, text, "x"))
        private[i] = kind
    rows += [(1000, None, None), (1001, "", ""), (1001, "", ""), (None, "a@b.cd", "y"), (1002, "Ab 1 a@ " * 20_000, "")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, strict string").repartition(3)).collect()
    assert len(found) == len(rows)
    right = sum({s.kind for s in r.learned} == ({private[r.doc_id]} - {None}) for r in found if r.doc_id in private)
    assert right >= 0.95 * len(private)
    assert [tuple(s) for r in found if r.doc_id is None for s in r.strict] == [("email", 0, 6)]
    assert personal_data.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def plain_audit(rows):
    texts = defaultdict(lambda: defaultdict(list))
    for text, lang, source in ([x or "" for x in r] for r in rows):
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        texts[lang][source].append([re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words])
    out = []
    for lang, sources in texts.items():
        documents = Counter(w for docs in sources.values() for d in docs for w in set(d))
        kept = sorted(w for w, n in documents.items() if n >= 3)
        counts = {s: Counter(w for d in docs for w in d if documents[w] >= 3) for s, docs in sources.items()}
        share = lambda c: {w: 1 + 10**9 * (c[w] + 1) // (sum(c.values()) + len(kept)) for w in kept}
        p, q = {s: share(c) for s, c in counts.items()}, share(sum(counts.values(), Counter()))
        for s in sources:
            pairs = sorted((-sum((p[s][w] - p[o][w]) ** 2 // p[o][w] for w in kept), o.encode()) for o in sources if o != s)
            terms = sorted((-((p[s][w] - q[w]) ** 2 // q[w]), w.encode()) for w in kept if counts[s][w] and p[s][w] > q[w])[:200]
            for part, items in (("pair", pairs), ("term", terms)):
                out += [(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(items, 1)]
    return sorted(out)


@pytest.mark.parametrize("cell", [(32, 16_384), (2, 20)])
def test_divergence_equals_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(source_divergence, "CELL_SOURCES", cell[0])
    monkeypatch.setattr(source_divergence, "CELL_TERMS", cell[1])
    monkeypatch.setattr(source_divergence, "PART_BYTES", 50)
    made = random.Random(2)
    vocabulary = ["".join(made.choices("abcÉé漢XYZ", k=made.randint(1, 4))) for _ in range(300)]
    rows = [(" ".join(made.choices(vocabulary, k=made.randint(0, 60))) + "-x1y", made.choice(["en", "fr", None]), f"s{made.randint(0, 6)}") for _ in range(200)]
    rows += [(None, "en", None), ("", None, ""), ("only here", "xx", "one"), ("", "xx", "two"), ("alone", "yy", "one"), rows[0], rows[0]]
    df = spark.createDataFrame([(*r, 1, "n") for r in rows], "text string, lang string, source string, number long, term string").repartition(3)
    found = source_divergence.audit(df).select("lang", "source", "part", "item", "value", "rank").collect()
    assert sorted(map(tuple, found)) == plain_audit(rows)


def test_divergence_of_nothing(spark):
    assert source_divergence.audit(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
