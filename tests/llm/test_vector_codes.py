"""Vector codes against a plain version that measures every part against every entry."""

from __future__ import annotations

import hashlib
import math
import random

from conftest import write_table

from terralayer.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(vectors: dict[int, list[float]]):
    """({id: (code, error)}, codebooks) of vectors of 16 components."""
    numbers = {i: [math.floor(4096 * x) for x in v] for i, v in sorted(vectors.items())}
    parts = {i: [tuple(v[2 * p : 2 * p + 2]) for p in range(8)] for i, v in numbers.items()}
    books = [[v[p] for v in list(parts.values())[:16]] for p in range(8)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), i) for i, e in enumerate(books[p]))

    for _ in range(6):
        chosen = [[nearest(p, v[p])[1] for v in parts.values()] for p in range(8)]
        for p in range(8):
            for entry in range(len(books[p])):
                mine = [v[p] for v, c in zip(parts.values(), chosen[p], strict=True) if c == entry]
                if mine:
                    books[p][entry] = tuple(sum(column) // len(mine) for column in zip(*mine, strict=True))
    found = {i: [nearest(p, v[p]) for p in range(8)] for i, v in parts.items()}
    return {i: ("".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def test_codes_equal_the_plain_version(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", 7)
    draw = random.Random(5)
    vectors = {i: [draw.gauss(0, 0.2) for _ in range(16)] for i in range(60)}
    vectors[9] = vectors[3]
    # Vectors as 32-bit floats, as the table stores them.
    single = spark.createDataFrame([(i, v, i % 3 or None, "mine") for i, v in vectors.items()], SCHEMA)
    vectors = {row.vec_id: row.embedding for row in single.collect()}
    bad = [(70, None), (71, [None] * 16), (72, [float("nan")] * 16), (73, [float("-inf")] * 16), (74, [0.5])]
    rows = [(i, v, i % 3 or None, "mine") for i, v in [*vectors.items(), *bad]]
    write_table(spark, str(tmp_path), "embeddings", rows, SCHEMA)
    expected, books = plain_codes(vectors)
    by_label = {}
    for i, (_, error) in expected.items():
        by_label[i % 3] = by_label.get(i % 3, 0) + error
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    got = {row.vec_id: row for row in vector_codes.vector_codes(spark, str(tmp_path)).collect()}
    assert got.pop(74)[1:3] == (None, None)
    assert {i: tuple(row)[1:] for i, row in got.items()} == {
        i: (*found, by_label[i % 3], digest) for i, found in expected.items()
    }


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0], None, ""), (2, None, 1, "")], SCHEMA)
    coded, books = vector_codes.compress_vectors(one)
    assert [tuple(row) for row in coded.collect()] == [(1, None, "00" * 8, 0)] and len(books[0]) == 1
    assert vector_codes.compress_vectors(one.where("vec_id = 2"))[0].count() == 0
    blank = spark.createDataFrame([(1, [], 1, ""), (2, [], 1, "")], SCHEMA)
    assert [row.code for row in vector_codes.compress_vectors(blank)[0].collect()] == ["00" * 8] * 2
