"""Finds personal data in texts: by strict patterns, and by a classifier that weak labelers teach.

E-mail and IP addresses, payment cards and phone numbers have strict patterns.
Names, other identifying numbers and secrets don't: their candidates are wide
patterns, and several labelers (shape, word lists, context) vote on each one.
Expectation-maximisation estimates from the votes of all candidates how
reliable each labeler is, so no labelled data is needed. The votes weighted
that way teach a classifier on the words and shapes around a candidate, and
that classifier decides.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidstar.llm.store import settled

#: Patterns that never scan a run of characters twice: runs are possessive and start where a run or the last match does.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
EMAIL_RUN = re.compile(r"[A-Za-z0-9._%+-]*+\Z")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
STRICT = ("email", "ip", "card", "phone")

#: Candidates without a strict pattern.
WIDE = {
    "name": re.compile(r"(?<!\w)[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]++(?: [A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]++){1,2}(?!\w)"),
    "number": re.compile(r"(?<![\w.])[0-9](?:[ .-]?[0-9]){7,18}+(?![\w])"),
    "secret": re.compile(r"(?<![\w/+=-])(?=[A-Za-z/+_-]{0,40}[0-9])[\w/+-]{20,}+"),
}

#: First names frequent in the languages of the corpus.
FIRST_NAMES = frozenset("""
    Alice Andrea Anna Antonio Barbara Carlos Carmen Charles Christine Claire Daniel David Elena Elizabeth Emma Eric Eva
    Francisco Hans Helen Isabel James Jan Jean Jennifer John Jorge Jose Juan Julia Karl Klaus Laura Linda Louis Lucia Luis
    Manuel Marco Maria Marie Martin Mary Michael Miguel Nicolas Patricia Paul Pedro Peter Pierre Robert Sabine Sarah Sofia
    Sophie Stefan Susan Thomas William""".split())
#: Beginnings of keys that services hand out.
KEY_STARTS = ("AKIA", "AIza", "ghp_", "glpat-", "sk_live_", "sk-", "xoxb-", "eyJ")
#: Words just before a candidate that speak for it, and words that speak against it.
CONTEXT = {
    "name": ({"name", "mr", "mrs", "ms", "dr", "dear", "contact", "sincerely", "regards", "herr", "frau", "señor", "señora", "monsieur", "madame"},
             {"the", "in", "of", "street", "university", "license", "licence", "version"}),
    "number": ({"phone", "tel", "call", "mobile", "fax", "account", "ssn", "passport", "card", "iban", "customer", "id"},
               {"isbn", "issn", "version", "page", "total", "order", "year", "rfc", "doi"}),
    "secret": ({"token", "key", "secret", "password", "passwd", "bearer", "credential", "authorization"},
               {"commit", "sha256", "md5", "checksum", "digest", "revision", "http", "https", "path"}),
}
CONTEXT_CHARS = 40
#: Strict matches this near make other personal data likely.
NEAR_CHARS = 200
LABELERS = 5

FEATURES = 1024
#: Most candidates that the classifier is trained on; the votes of all candidates are counted.
TRAINING_ROWS = 20_000
#: Probability from which a candidate counts as personal data.
CERTAIN = 0.8


class Span(NamedTuple):
    """Code points of a text from ``start`` up to ``end``."""

    kind: str
    start: int
    end: int


def _emails(text: str) -> Iterator[re.Match]:
    """Leftmost matches, looked for only around the at signs."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        if start < at and (match := EMAIL.match(text, start)):
            yield match
            done = match.end()
        else:
            done = at + 1
        at = text.find("@", done)


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def strict_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each strict pattern that hold up; those that don't aren't tried again."""
    found = [Span("email", *m.span()) for m in _emails(text)]
    found += [Span("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append(Span("card", *match.span()))
    found += [Span("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def _shape(text: str) -> str:
    """``A``, ``a`` and ``9`` for runs of letters and digits."""
    return re.sub(r"[0-9]+", "9", re.sub(r"[^\W\d_A-Z]+", "a", re.sub(r"[A-Z]+", "A", text[:80])))


def _votes(kind: str, body: str, before: list[str], lead: str, near: bool) -> list[int]:
    """One vote of each labeler: 1 for personal data, -1 against it, 0 without an opinion."""
    good, bad = CONTEXT[kind]
    if kind == "name":
        parts = body.split(" ")
        listed = 1 if parts[0] in FIRST_NAMES else -1
        form = 1 if len(parts) == 2 and all(len(p) > 2 for p in parts) else -1
    elif kind == "number":
        groups = re.split(r"[ .-]", body)
        listed = 0
        form = 1 if len(groups) > 1 and all(2 <= len(g) <= 4 for g in groups) or len(groups) == 1 and len(body) in (16, 9) else -1
    else:
        listed = 1 if body.startswith(KEY_STARTS) else 0
        form = 1 if len(set(body)) >= 10 and sum(c.isdigit() for c in body) >= 4 and "/" not in body else -1
    context = 1 if good & set(before) else -1 if bad & set(before[-2:]) else 0
    assigned = 1 if lead.rstrip("\"' ").endswith(("=", ":")) else 0 if kind == "name" else -1
    return [form, listed, context, assigned, 1 if near else 0]


def _features(kind: str, body: str, before: list[str], after: list[str]) -> list[int]:
    """Hashed words around a candidate, its shape and its length."""
    names = [f"{kind} {x}" for x in ("", f"shape {_shape(body)[:12]}", f"size {min(len(body) // 4, 12)}", *(f"before {w}" for w in before[-3:]), *(f"after {w}" for w in after[:2]))]
    return sorted({zlib.crc32(n.encode()) % FEATURES for n in names})


def candidates(text: str, strict: list[Span]) -> Iterator[tuple[Span, list[int], list[int]]]:
    """Spans that no strict match touches, with the labelers' votes and the classifier's features."""
    taken = np.array(sorted((s.start, s.end) for s in strict), np.int64).reshape(-1, 2)
    ends = np.maximum.accumulate(taken[:, 1]) if len(taken) else taken[:, 1]
    for kind, pattern in WIDE.items():
        for match in pattern.finditer(text):
            start, end = match.span()
            later = int(np.searchsorted(taken[:, 0], end))  # strict spans before this one start before the end
            if later and ends[later - 1] > start:
                continue
            near = bool(later and start - ends[later - 1] < NEAR_CHARS or later < len(taken) and taken[later, 0] - end < NEAR_CHARS)
            lead = text[max(0, start - CONTEXT_CHARS) : start]
            before = re.findall(r"\w+", lead.lower())[-4:]
            if kind == "name" and match[0].partition(" ")[0] not in FIRST_NAMES and not CONTEXT[kind][0] & set(before):
                continue  # two capitals alone are no sign of a name
            after = re.findall(r"\w+", text[end : end + CONTEXT_CHARS].lower())[:2]
            yield Span(kind, start, end), _votes(kind, match[0], before, lead, near), _features(kind, match[0], before, after)


FOUND = "strict array<struct<kind string, start int, end int>>"
WIDER = "wide array<struct<kind string, start int, end int, votes array<int>, features array<int>>>"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
    wider = [*span, ("votes", pa.list_(pa.int32())), ("features", pa.list_(pa.int32()))]
    for batch in batches:
        strict, wide = [], []
        for text in batch.column(1):
            text = text.as_py() or ""
            spans = strict_spans(text)
            strict.append([s._asdict() for s in spans])
            wide.append([{**s._asdict(), "votes": votes, "features": features} for s, votes, features in candidates(text, spans)])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(strict, pa.list_(pa.struct(span))), pa.array(wide, pa.list_(pa.struct(wider)))], ["key", "strict", "wide"])


def label_probabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that a candidate is personal data, for each distinct row of votes standing ``counts`` times.

    Expectation-maximisation with two classes: each labeler has its own
    chances to vote 1, 0 and -1 in either class. It starts from the votes' majority.
    """
    chosen = np.stack([votes == v for v in (-1, 0, 1)], axis=-1).astype(float)  # pattern, labeler, vote
    private = 1 / (1 + np.exp(-votes.sum(axis=1)))
    for _ in range(rounds):
        logs = []
        for share in (1 - private, private):
            weight = counts * share
            chances = np.einsum("p,plv->lv", weight, chosen) + 1
            chances /= chances.sum(axis=1, keepdims=True)
            logs.append(np.log(weight.sum() + 1) + np.einsum("plv,lv->p", chosen, np.log(chances)))
        private = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return private


def train(features: list[list[int]], targets: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Weights of a logistic regression on sets of hashed features, for targets between 0 and 1."""
    rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
    columns = np.fromiter((c for f in features for c in f), np.int64, len(rows))
    weights, speed = np.zeros(FEATURES), np.full(FEATURES, 1e-6)
    for _ in range(rounds):
        scores = np.bincount(rows, weights[columns], len(features))
        errors = 1 / (1 + np.exp(-scores)) - targets
        slope = np.bincount(columns, errors[rows], FEATURES) / len(features) + 1e-5 * weights
        speed += slope**2
        weights -= 0.5 * slope / np.sqrt(speed)
    return weights


def learn(wide: DataFrame) -> np.ndarray:
    """The classifier's weights, taught by the votes on all candidates (rows with ``kind``, ``votes``, ``features``)."""
    patterns = wide.groupBy("kind", "votes").count().collect()  # at most 3^5 for each kind
    taught = {}
    for kind in sorted({p.kind for p in patterns}):
        own = [p for p in patterns if p.kind == kind]
        chances = label_probabilities(np.array([p.votes for p in own]), np.array([p["count"] for p in own], float))
        taught.update({(kind, *p.votes): c for p, c in zip(own, chances, strict=True)})
    if not taught:
        return np.zeros(FEATURES)
    sample = wide.orderBy(F.xxhash64("kind", "votes", "features", "start"), "start").limit(TRAINING_ROWS).select("kind", "votes", "features").collect()
    return train([r.features for r in sample], np.array([taught[(r.kind, *r.votes)] for r in sample]))


def find_personal_data(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data of every row: the key, ``strict`` and ``learned`` spans (kind, start, end), sorted by kind and start.

    Strict kinds are email, ip, card and phone, in this order; learned ones are
    name, number and secret. Positions are code points, ends exclusive. A NULL
    or empty text has no spans. Rows are judged one by one, so repeated rows
    and repeated or NULL keys stay as they are. Other columns are ignored.
    """
    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    scanned = settled(rows.mapInArrow(_scan, f"key {rows.schema['key'].dataType.simpleString()}, {FOUND}, {WIDER}"), "personal-data")
    weights = learn(scanned.select(F.inline("wide")))
    # As an array literal the weights are a constant of the plan.
    known = F.array(*(F.lit(float(w)) for w in weights))
    least = float(np.log(CERTAIN / (1 - CERTAIN)))
    sure = F.filter("wide", lambda c: F.aggregate(c["features"], F.lit(0.0), lambda total, at: total + F.element_at(known, at + 1)) >= least)
    learned = F.transform(sure, lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    return scanned.select(F.col("key").alias(key), "strict", learned.alias("learned"))
