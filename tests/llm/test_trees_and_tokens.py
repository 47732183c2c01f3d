"""Conversation trees, dataset proofs and byte-pair encoding on small rows with
nulls, ties, repeats and odd characters. All texts are made up for the tests."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from docfill.llm import byte_pairs, conversations, manifest

TURNS = "conv_id long, turn long, role string, text string, path string, depth int"


@pytest.mark.parametrize("deep", [0, 2000, 10 ** 9])
def test_conversation_tree_equals_plain_python(spark, monkeypatch, deep):
    monkeypatch.setattr(conversations, "DEEP_BYTES", deep)
    monkeypatch.setattr(conversations, "ID_RANGE", 7)
    monkeypatch.setattr(conversations, "HOT_PARENT", 20)
    rng = random.Random(2)
    talks = {c: tuple((rng.choice(["user", ""]), rng.choice(["é", "no", ""])) for _ in range(rng.randrange(6))) for c in range(150)}
    talks |= {c: (("user", "a common start"), ("", "and end")) for c in range(200, 260)} | {-3: (("x" * 9, "y" * 20_000),) * 30}
    rows = [(c, i if i else None, role or None, text or None, "p", 1) for c, talk in talks.items() for i, (role, text) in enumerate(talk)]
    rng.shuffle(rows)
    rows.append((None, 1, "user", "of no conversation", "p", 1))
    found = conversations.prefix_tree(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in talks], "conv_id long"))
    members = defaultdict(list)
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            members[talk[:d]].append(c)
    below = {path: [p for p in members if p[:len(path)] == path] for path in members}
    expected = []
    for path, convs in members.items():
        children = [p for p in below[path] if len(p) == len(path) + 1]
        leaves = [p for p in below[path] if len(below[p]) == 1]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below[path] if p)
        ends = ",".join(str(c) for c in sorted(convs) if talks[c] == path)
        expected.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), len(children),
                         len(leaves), saved, sha256(ends.encode()).hexdigest()))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


def test_repeated_and_tied_turns_give_one_tree_in_any_order(spark):
    rows = [(1, 0, "user", "b", "", 0), (1, 0, "user", "a", "", 0), (1, 0, "user", "a", "", 0), (2, None, None, "c", "", 0)]
    trees = [sorted(map(str, conversations.prefix_tree(spark.createDataFrame(r, TURNS)).collect())) for r in (rows, rows[::-1])]
    assert trees[0] == trees[1] and len(trees[0]) == 5
    assert conversations.prefix_tree(spark.createDataFrame([], TURNS)).collect() == []


def _digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [_digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


@pytest.mark.parametrize("small", [0, 10_000])
def test_proofs_lead_from_each_row_to_the_root(spark, monkeypatch, small):
    monkeypatch.setattr(manifest, "SMALL_LEVEL", small)
    rows = [(i, "hot" if i % 2 else f"s{i % 7}", f"text {i}", "x", 0) for i in range(90)]
    rows += [(None, None, None, None, None), (5, "hot", "an id twice", None, 1), (5, "hot", "an id twice", None, 1), (7, "", "é🙂" * 9999, None, 1)]
    made = spark.createDataFrame(rows, "doc_id long, source string, text string, tree string, root int")
    proved = manifest.with_proofs(made.withColumn("leaf", manifest.row_digest(["doc_id", "text"])))
    found = proved.withColumn("folded", manifest.folded("leaf")).withColumn("forged", manifest.folded(manifest.row_digest(["text"]))).collect()
    groups = defaultdict(list)
    for i, source, text, *_ in rows:
        own = _digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, text)))
        groups[source].append((i is not None, i or 0, own))
    roots = {s: _root([x[2] for x in sorted(g)]) for s, g in groups.items()}
    root = _root([roots[s] for s in sorted(roots, key=lambda s: (s is not None, s or ""))])
    assert len(found) == len(rows) and {r.tree for r in found} == {"x", None}
    assert all(r.root == root == r.folded != r.forged and r.subroot == roots[r.source] for r in found)
    assert manifest.with_proofs(proved.select("doc_id", "source", "leaf").limit(0)).collect() == []


def test_a_single_row_is_its_own_root(spark):
    row = manifest.with_proofs(spark.sql("SELECT 1L AS doc_id, 'a' AS source, sha2('x', 256) AS leaf")).first()
    assert row.leaf == row.subroot == row.root and row.steps == []


@pytest.fixture(scope="session")
def vocabulary_file(model_file):
    return model_file.replace("piece_bpe_32k.model", "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def vocabulary(vocabulary_file):
    with open(vocabulary_file, encoding="utf-8") as file:
        return byte_pairs.Vocabulary(file.read())


ODD = ["", " \n\n  x  ", "a" * 3000, "ab " * 50_000, "<|endoftext|> a <|endoftext|><|endoftext|>", "I'll don't 'S", "࢏՘x 🙂 𝒳1²५",
       "\x1c \x85 　 z", "ſtrange K"]


def test_tokens_equal_the_original_library(vocabulary, vocabulary_file):
    original = Tokenizer.from_file(vocabulary_file)

    @settings(max_examples=200, deadline=None)
    @given(st.lists(st.text() | st.text("ab 'sl1\n"), max_size=5))
    def check(texts):
        for text, ids in zip(texts, vocabulary.encode(texts), strict=True):
            expected = original.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(ids, "<i4").tolist() == expected
            assert next(vocabulary.decode([ids])) == original.decode(expected, skip_special_tokens=False)

    check()
    words = ["".join(random.Random(i).choices("aeinrst", k=70 + i)) for i in range(50)]  # beyond the short ones
    for text, ids in zip(ODD + words, vocabulary.encode(ODD + words), strict=True):
        assert np.frombuffer(ids, "<i4").tolist() == original.encode(text, add_special_tokens=False).ids


def test_tokens_of_a_table(spark, documents, vocabulary_file):
    rows = [*enumerate(ODD), (None, None), (1, "twice"), (1, "twice")]
    found = byte_pairs.with_text(byte_pairs.with_token_ids(documents(rows), vocabulary_file), vocabulary_file).collect()
    assert sorted(r.decoded for r in found) == sorted(t or "" for _, t in rows)
    assert byte_pairs.with_token_ids(documents([]), vocabulary_file).collect() == []
