"""Licence phrases and notices against plain Python over every word and every block."""

import math
import random
import re

from dimflow.llm import license_scan
from dimflow.llm.queries import find_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def phrase_row(text):
    words = WORD.findall(lower(text))
    at = [(i, label) for p, label in license_scan.PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    places = sorted(i for i, _ in at)
    return len(words), len(at), places[0] if at else None, places[-1] if at else None, ",".join(sorted({label for _, label in at}))


def blocks(text, notices, share, block):
    words = WORD.findall(lower(text))
    found = set()
    for start in range(0, max(0, len(words) - 1 - block // 2) + 1, block // 2):
        part = set(words[start : start + block])
        for label, notice in notices.items():
            own = set(WORD.findall(lower(notice)))
            if len(own & part) >= math.ceil(share * len(own) - 1e-9):
                found.add((start, label, round(len(own & part) / len(own), 9)))
    return found


def texts():
    """Invented texts around whole, cut, spread and changed notices."""
    draw = random.Random(5)
    common = "the of to in and or is this you software license free work".split()
    out = [None, "", " ,;", "MIT License", "mit license mit license", "cc-by CC BY: cc by", "É MIT\x00LICENSE ünder", "the Apache Licensed", "GNU General Public License" * 3]
    for notice in license_scan.NOTICES.values():
        words = notice.split()
        for dropped in (0, 2, 5):
            kept = draw.sample(words, len(words) - dropped) if dropped else words
            filler = [draw.choice(common) for _ in range(draw.randrange(200))]
            out.append(" ".join(filler + kept + filler[:50]))
    out.append(" ".join(draw.choice(common) for _ in range(100_000)) + " " + license_scan.NOTICES["mit"])
    return out


def test_blocks_equal_brute_force(spark):
    rows = [(i % 20, t, "x") for i, t in enumerate(texts())] + [(None, license_scan.NOTICES["bsd"], "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score string")
    for share, block in ((0.8, 96), (0.6, 20)):
        got = sorted(((r.doc_id, r.first_word, r.label, round(r.score, 9)) for r in license_scan.similar_blocks(docs, share=share, block=block).collect()), key=str)
        want = sorted(((i, *b) for i, t, _ in rows for b in blocks(t, license_scan.NOTICES, share, block)), key=str)
        assert got == want and len(got) > 10
    assert license_scan.similar_blocks(docs.limit(0)).count() == 0


def test_phrases_equal_brute_force(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts())], "doc_id bigint, text string")
    for r in license_scan.with_phrases(docs).collect():
        assert (r.n_words, r.n_places, r.first_word, r.last_word, ",".join(r.phrase_labels)) == phrase_row(r.text), r.text[:80]


def test_job_over_tables_with_nulls_and_repeated_rows(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text").collect()
    want = sorted((r.doc_id, *phrase_row(r.text)) for r in docs)
    out = find_licenses(spark, f"{data_root}/odd").collect()
    assert sorted(((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in out), key=str) == sorted(want, key=str)
    for r in out:
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
