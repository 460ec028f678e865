"""Secrets against Python's own pattern matching, URL-safe keys, and the cover tree's promises."""

from __future__ import annotations

import base64
import os
import random
import re

import numpy as np

from candela.llm import secret_scan, vector_search
from candela.llm.texts import table


def plain_finds(text):
    """Spans that the three patterns find, as kind:start:end."""
    found = []
    for kind, (name, pattern, group, least) in enumerate(secret_scan.FORMS):
        found += [(m.start(), kind, f"{name}:{m.start()}:{m.end()}")
                  for m in re.finditer(pattern, text or "", re.ASCII) if len(m.group(group)) >= least]
    return ",".join(span for _, _, span in sorted(found))


def test_patterns_match_like_python(spark, data_root):
    docs = table(spark, os.path.join(data_root, "odd"), "documents").select("doc_id", "text").distinct()
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = secret_scan.find_secrets(docs).collect()
    assert len(found) == len(texts) and any(r.spans for r in found)
    for r in found:
        by_form = ",".join(s for s in r.spans.split(",") if not s.startswith("random"))
        assert by_form == plain_finds(texts[r.doc_id]), r.doc_id


def test_random_keys_go_and_names_stay(spark):
    # All keys are made up for the test.
    draw = random.Random(5)
    keys = [base64.urlsafe_b64encode(draw.randbytes(32)).decode().rstrip("=") for _ in range(300)]
    keys += [base64.b64encode(draw.randbytes(18)).decode() for _ in range(300)]
    names = ["src/main/resources/application/config/production-settings", "some-long-file-name-with-many-words-in-a-row",
             "getUserAccountInformationFromTheDatabaseService", "test_that_the_second_value_is_kept_when_1_row_fails",
             "550e8400-e29b-41d4-a716-446655440000", "-" * 40, "2024-03-15-meeting-notes-final-version-2"]
    rows = [(i, f"see {word} there", "own") for i, word in enumerate(keys + names)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    left = {r.doc_id: (r.text, r.secrets) for r in secret_scan.redact(docs).collect()}
    assert sum(left[i] == ("see [secret] there", "own") for i in range(600)) >= 0.95 * 600
    assert all(left[i] == (text, own) for i, text, own in rows[600:])


def nodes(node):
    yield node
    for child in node.children:
        yield from nodes(child)


def test_cover_tree_covers_and_separates():
    draw = np.random.default_rng(2)
    points = np.floor(np.repeat(draw.normal(size=(30, 8)), 100, 0) * 500 + draw.normal(size=(3000, 8)) * 20)
    tree = vector_search.cover_tree(points)
    assert len(tree.children) > 1 and any(child.children for child in tree.children)
    for node in nodes(tree):
        assert (np.linalg.norm(points[node.places] - node.centre, axis=1) <= node.radius + 1e-9).all()
        assert (points[node.places] == node.centre).all(axis=1).any()
        if node.children:
            assert sorted(np.concatenate([c.places for c in node.children])) == sorted(node.places)
            assert max(c.radius for c in node.children) <= node.radius / vector_search.SHRINK
            tops = np.array([c.centre for c in node.children])
            apart = np.linalg.norm(tops[:, None] - tops[None], axis=2)[~np.eye(len(tops), dtype=bool)]
            assert apart.min() > node.radius / vector_search.SHRINK


def test_many_equal_vectors(spark):
    rows = [(i, [0.5, 1.0]) for i in range(3000)] + [(3000, [2.0, 2.0])]
    found = vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), k=3, every=1000)
    got = sorted((r.query_id, r["rank"], r.vec_id) for r in found.collect())
    assert got == [(0, 1, 3000), (0, 2, 1), (0, 3, 2), (1000, 1, 3000), (1000, 2, 0), (1000, 3, 1),
                   (2000, 1, 3000), (2000, 2, 0), (2000, 3, 1), (3000, 1, 0), (3000, 2, 1), (3000, 3, 2)]
