"""The n-gram join against brute force, on made-up families of edited texts."""

import random
import re

import pytest

from tidemart.llm.ngram_join import join_by_ngrams


def shingle_set(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def components(texts, n, percent):
    sets = [shingle_set(t, n) for t in texts]
    root = list(range(len(sets)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                one, other = sorted((top(i), top(j)))
                root[other] = one
    return {i: (len(s), top(i)) for i, s in enumerate(sets)}


@pytest.fixture(scope="module")
def texts():
    """Invented texts: families of copies with one to nine edits, exact copies, short and blank ones."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefü", k=rng.randint(2, 6))) for _ in range(300)]
    made = []
    for length in (8, 40, 130, 130, 700):
        base = rng.choices(words, k=length)
        for _ in range(45):
            copy = list(base)
            for _ in range(rng.randint(0, 9)):
                at = rng.randrange(len(copy))
                copy[at:at + 1] = rng.choice([[], [copy[at], "new"], [rng.choice(words)], [str(rng.random())]])
            made.append(" ".join(copy))
    made += [" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(60)]
    made += [made[0].upper(), None, "", " \n\t", "one", "ONE", "one two", "a b c " * 4000]
    rng.shuffle(made)
    return made


@pytest.mark.parametrize("words,percent", [(3, 90), (1, 60)])
def test_components_equal_brute_force(spark, texts, words, percent):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = join_by_ngrams(docs, words=words, percent=percent, carried=["doc_id"]).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components(texts, words, percent)


def test_odd_rows(spark):
    schema = "doc_id long, text string, id string, root int, component_id string"
    assert join_by_ngrams(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, "a b c", "x", 1, "c"), (3, "a b c", "y", 2, "c"), (3, "a b c", "z", 3, "c"), (2, "A B C", None, None, None)]
    found = join_by_ngrams(spark.createDataFrame(rows, schema)).collect()
    assert sorted((str(r.id), str(r.root), r.component_id) for r in found) == [
        ("None", "None", 2), ("x", "1", None), ("y", "2", 2), ("z", "3", 2)]
