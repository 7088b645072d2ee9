"""License, term and repetition scans against brute force, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from inspectra.llm import licenses, lyndon, periodic_runs, source_divergence
from inspectra.llm.license_rules import ANCHORS, NAMES, PHRASES, rules
from inspectra.llm.tables import returning_memory

DOCS = "doc_id long, text string, lang string, source string, runs string, words string, term string, licenses string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _docs(spark, rows):
    """Documents with columns whose names clash with those that operators use themselves."""
    return spark.createDataFrame([(*row, "r", "w", "t", "l") for row in rows], DOCS)


# Licenses.

def _spans(spark, text):
    row = licenses.license_spans(_docs(spark, [(1, text, None, None)])).first()
    return [(s.start, s.end, s.label, s.proven) for s in row.licenses]


def test_fixed_phrases_are_found_wherever_their_words_stand(spark):
    rng = random.Random(3)
    parts = [*PHRASES, "mit", "the", "cc", "by", "nc", "license", "version 2", "été", "LICENSE,", "-"]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(150)]
    texts += [None, "", "...", "cc by nc cc by nc", "x " * 40_000 + "under the MIT license"]
    found = licenses.license_spans(_docs(spark, [(i, t, None, None) for i, t in enumerate(texts)])).collect()
    assert len(found) == len(texts)
    for row in found:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[row.doc_id] or "").translate(LOWER))
        expected = [
            (i, label) for i in range(len(words)) for phrase, label in PHRASES.items()
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        assert row.n_words == len(words)
        assert sorted((s.start, s.label) for s in row.licenses if s.proven) == sorted(expected)


def test_the_longer_or_stronger_of_two_nested_detections_stays(spark):
    assert _spans(spark, "GNU Lesser General Public License, version 3") == [(0, 7, "lgpl-3", False)]
    assert _spans(spark, "licensed under the GNU General Public License, version 3.") == [(0, 9, "gpl-3", False)]
    assert _spans(spark, "SPDX-License-Identifier: BSD-3-Clause") == [(0, 6, "bsd-3-clause", False)]
    assert _spans(spark, "CC BY-NC 4.0") == [(0, 5, "cc-by-nc-4", False), (0, 3, "cc-by-nc", True)]
    assert _spans(spark, "a mitten, an apache and a gplike word") == []


def test_every_rule_needs_its_keyword_and_an_anchor(spark):
    for rule in rules():
        assert re.compile(rule.pattern)
    for label, keyword, name in NAMES:
        # The shortest text that a pattern takes: optional parts left out, the first of all choices.
        plain = name.replace("licen[cs]e", "license")
        while (simpler := re.sub(r"\((?:\?:)?[^()]*\)\?| \?|\w\?", "", plain)) != plain:
            plain = simpler
        plain = re.sub(r"\((?:\?:)?([^()|]*)[^()]*\)", r"\1", plain).split("|")[0].replace("\\d", "4").strip()
        if not re.fullmatch(name, plain):
            continue
        assert keyword in plain or keyword.split()[0] in name, (label, keyword, plain)
        assert any(anchor in f" {plain} " for anchor in ANCHORS), (label, plain)


def test_license_query_on_an_empty_table(spark):
    assert licenses.license_spans(_docs(spark, [])).collect() == []


# Terms by source.

def _expected_divergence(rows, least, reported):
    counts, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
        sources[lang].add(source)
    out = set()
    for lang, own in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= least]

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept)
            return [1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept]

        by_source = {s: shares(counts[lang, s]) for s in own}
        usual = shares(sum((counts[lang, s] for s in own), Counter()))
        for s in own:
            pairs = [(o, sum((p - q) ** 2 // q for p, q in zip(by_source[s], by_source[o], strict=True))) for o in own - {s}]
            terms = [(t, (p - q) ** 2 // q) for t, p, q in zip(kept, by_source[s], usual, strict=True) if p > q and counts[lang, s][t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, reported)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(found[:most])}
    return out


def test_sources_diverge_as_in_brute_force(spark):
    rng = random.Random(5)
    stems = ["a", "Ab", "abcd", "abcde", "abcdefgh", "abcdefghi", "été", "東京" * 9, "x" * 70, "x" * 71, "B2b", "straße"]
    stems += ["".join(rng.choice("abcé") for _ in range(rng.randrange(1, 12))) for _ in range(60)]
    rows = [
        (i, " ".join(rng.choice(stems[: 10 + 12 * (i % 5)]) for _ in range(rng.randrange(60))), rng.choice(["en", "de", None]),
         rng.choice(["s1", "s2", "S3", "é", None]))
        for i in range(120)
    ]
    rows += [rows[0], rows[0], (None, None, "en", "quiet"), (200, "", "alone", "one"), (201, "rare words", "fr", "a"), (202, "1 2", "fr", "b")]
    rows.append((203, "long text " * 60_000, "en", "s1"))
    found = {tuple(r) for r in source_divergence.source_divergence(_docs(spark, rows), reported=7).collect()}
    assert found == _expected_divergence(rows, 3, 7)


def test_blocks_of_terms_add_up(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_VALUES", 20)
    rows = [(i, " ".join(f"w{chr(97 + (i * k) % 26)}" for k in range(30)), "en", f"s{i % 4}") for i in range(40)]
    found = {tuple(r) for r in source_divergence.source_divergence(_docs(spark, rows)).collect()}
    assert found == _expected_divergence(rows, 3, 200)


def test_divergence_of_an_empty_table(spark):
    assert source_divergence.source_divergence(_docs(spark, [])).collect() == []


# Periodic runs.

def _runs(words, least, repeats):
    """Every run by trying all periods."""
    found = []
    for period in range(1, len(words) // repeats + 1):
        low = 0
        while low + period < len(words):
            high = low
            while high + period < len(words) and words[high] == words[high + period]:
                high += 1
            length = high + period - low
            smaller = (q for q in range(1, period) if words[low + q : low + length] == words[low : low + length - q])
            if high > low and length >= max(least, repeats * period) and not any(smaller):
                found.append((low, length, period))
            low = high + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_lyndon_words_are_the_longest():
    rng = random.Random(1)
    for _ in range(400):
        values = np.unique([rng.randrange(3) for _ in range(rng.randrange(1, 20))], return_inverse=True)[1].tolist()
        expected = [
            max(j - i for j in range(i + 1, len(values) + 1) if all(values[i:j] < values[k:j] for k in range(i + 1, j)))
            for i in range(len(values))
        ]
        assert lyndon.longest_lyndon_words(values) == expected
    assert lyndon.longest_lyndon_words([]) == []


@pytest.mark.parametrize(("least", "repeats"), [(2, 2), (6, 4)])
def test_runs_equal_brute_force(least, repeats):
    rng = random.Random(2)
    for _ in range(600):
        values = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randrange(30))]
        values += values[-rng.randrange(1, 6) :] * rng.randrange(6)
        found = lyndon.periodic_runs(np.array(values, np.int64), least, repeats)
        assert [tuple(run) for run in found.tolist()] == _runs(values, least, repeats)


def test_repeats_are_taken_out_of_texts(spark):
    rng = random.Random(7)

    def text():
        words = [rng.choice("ab A été x1 .".split()) for _ in range(rng.randrange(40))]
        words += words[-rng.randrange(1, 9) :] * rng.randrange(9) + ["end"] * rng.randrange(2)
        return rng.choice(["", " "]) + rng.choice([" ", "\n", " \t "]).join(words)

    rows = [(i, text(), None, None) for i in range(250)]
    rows += [(900, None, None, None), (901, "", None, None), (902, " \n", None, None), (None, "a b " * 9, None, None), rows[3], rows[3]]
    rows.append((903, "over and over again " * 60_000, None, None))
    found = periodic_runs.collapse_runs(_docs(spark, rows)).collect()
    assert len(found) == len(rows)
    texts = {row[0]: row[1] for row in rows}
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        runs = [(0, len(words), 4)] if row.doc_id == 903 else _runs(words, 6, 4)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(run) for run in row.runs] == runs
        assert row.text == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_run_digests_name_the_longest_run(spark):
    rows = [(1, "a a a a a a b c b c b c b c b c", None, None), (2, "nothing here", None, None)]
    found = {r.doc_id: r for r in periodic_runs.run_digests(periodic_runs.collapse_runs(_docs(spark, rows))).collect()}
    assert tuple(found[1])[1:6] == (2, 6, 10, 2, 5000)
    assert tuple(found[2])[1:6] == (0, None, None, None, None)
    assert periodic_runs.collapse_runs(_docs(spark, [])).collect() == []


def test_a_waiting_worker_keeps_no_memory_of_its_last_batches():
    def resident() -> int:
        return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    def run(batches):
        held = [pa.array([str(n) for n in range(100_000)]) for _ in range(100)]
        yield from batches
        del held

    before = resident()
    assert list(returning_memory(run)(iter([]))) == []
    assert resident() - before < 40_000_000
