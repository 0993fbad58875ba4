"""Source audit against plain Python, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from encore.llm.source_terms import audit_sources

SCHEMA = "lang string, source string, text string, value int"


def _expected(rows: list[tuple], top: int) -> set[tuple]:
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text, _ in rows:
        lang, source = lang or "", source or ""
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", lower)
        groups.add((lang, source))
        counts[lang, source].update(words)
        docs[lang].update(set(words))
    out = set()
    for lang, source in groups:
        kept = [t for t, d in docs[lang].items() if d >= 3]

        def shares(*which: tuple) -> dict[str, int]:
            n = {t: sum(counts[g][t] for g in which) for t in kept}
            return {t: 1 + 10**9 * (c + 1) // (sum(n.values()) + len(kept)) for t, c in n.items()}

        p, whole = shares((lang, source)), shares(*[g for g in groups if g[0] == lang])
        differ = lambda p, q: (p - q) ** 2 // q
        pairs = []
        for other in groups:
            if other[0] == lang and other[1] != source:
                q = shares(other)
                pairs.append((-sum(differ(p[t], q[t]) for t in kept), other[1].encode()))
        terms = [(-differ(p[t], whole[t]), t.encode()) for t in kept if counts[lang, source][t] and p[t] > whole[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


@pytest.mark.parametrize("digest_bits", [64, 5])
def test_equals_plain_counts(spark, digest_bits):
    """With five bits, nearly every word shares its digest with others."""
    rng = random.Random(3)
    words = [a + b for a in ("ka", "Lo", "é", "漢", "run", "x") for b in ("", "mi", "Ta", "ñu", "z", "or")]
    rows = []
    for i in range(90):
        source = rng.choice(["s1", "s2", "s3", None])
        some = rng.sample(words, 12) + (["Only"] * 3 if source == "s1" else [])
        rows.append((rng.choice(["en", "de", None]), source, ", ".join(rng.choices(some, k=rng.randint(0, 60))), i))
    rows += [rows[0], rows[0], ("en", "s9", None, 1), ("fr", "s1", "once", 1), ("fr", "s2", "", 1), ("en", "s1", "ka " * 20_000, 1)]
    found = audit_sources(spark.createDataFrame(rows, SCHEMA).repartition(4), top=7, digest_bits=digest_bits)
    assert {tuple(r) for r in found.collect()} == _expected(rows, 7)


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0
