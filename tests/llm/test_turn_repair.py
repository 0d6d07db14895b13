"""Turn repair against all possible edits, on short made-up conversations."""

import hashlib
import itertools
import random
import re

import numpy as np

from tidemart.llm.turn_repair import LETTERS, cheapest_edits, edit_steps, frequent_pairs, repair_conversations, repair_report

ORDER = re.compile("(s?(ua)+)?")


def by_trial(letters):
    """The cheapest edits, found by trying all of them with up to two insertions in a row."""
    insertions = ["", "u", "a", "ua", "au"]
    best = None
    choices = []
    for c in letters:
        extra = 3 if c.isupper() else 0
        keep = [] if c == "x" else [(extra, "K", c.lower()), (3 + extra, "R", "u"), (3 + extra, "R", "a")]
        choices.append([(4, "D", ""), *keep])
    for edits in itertools.product(*choices):
        for gaps in itertools.product(insertions, repeat=len(letters) + 1):
            roles = gaps[0] + "".join(e[2] + g for e, g in zip(edits, gaps[1:]))
            if ORDER.fullmatch(roles):
                audit = "I" * len(gaps[0]) + "".join(e[1] + "I" * len(g) for e, g in zip(edits, gaps[1:]))
                best = min(best or (99, ""), (sum(e[0] for e in edits) + 3 * sum(map(len, gaps)), audit))
    return best


def test_edits_equal_all_trials():
    sequences = ["".join(s) for n in range(3) for s in itertools.product(LETTERS, repeat=n)]
    rng = random.Random(5)
    sequences += sorted({"".join(rng.choices(LETTERS, k=3)) for _ in range(60)})
    assert dict(zip(sequences, cheapest_edits(sequences))) == {s: by_trial(s) for s in sequences}


def test_sharing_changes_nothing():
    rng = random.Random(6)
    sequences = ["".join(rng.choices(LETTERS, k=rng.randint(0, 60))) for _ in range(80)] + ["ua" * 3000, "x" * 5000, "U" * 999]
    assert cheapest_edits(sequences) == [cheapest_edits([s])[0] for s in sequences]
    for s, (_, audit) in zip(sequences, cheapest_edits(sequences)):
        steps = edit_steps(s, audit)
        assert ORDER.fullmatch("".join((x["role"] or s[x["place"] - 1].lower())[0] for x in steps if x["edit"] != "D"))


def test_pairs_expand_to_the_text():
    text = np.random.default_rng(7).integers(-1, 4, size=3000)
    rules, short = frequent_pairs(text, 4)
    spell = lambda k: [k] if k < 4 else spell(rules[k - 4][0]) + spell(rules[k - 4][1])
    assert [x for k in short.tolist() for x in spell(k)] == text.tolist()
    pairs = [p for p in zip(short.tolist(), short[1:].tolist()) if min(p) >= 0 and p[0] != p[1]]
    assert len(pairs) == len(set(pairs))


SCHEMA = "conv_id long, turn long, role string, text string, place string"


def test_conversations(spark):
    # Made-up turns with each kind of fault.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 3, "assistant", "Hello. \n"),
             (1, 4, "user", "Bye"), (2, 0, "assistant", "Yes."), (3, None, "user", None), (3, 7, "tool", "42."),
             (None, 0, "user", "A?"), (None, 1, "assistant", "B!")]
    table = spark.createDataFrame([(*t, "clash") for t in turns], SCHEMA)
    asked = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "conv_id long")
    found = {r.conv_id: r for r in repair_report(table, asked).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert {i: tuple(r)[1:] for i, r in found.items()} == {
        1: (1, 0, 1, 1, 1, 8, "KKDKD", digest("system:Be kind.", "user:Hi!", "assistant:Hello. \n")),
        2: (0, 0, 0, 0, 0, 3, "IK", digest("user:", "assistant:Yes.")),
        3: (0, 1, 0, 0, 1, 8, "DD", digest()),
        4: (0, 0, 0, 0, 0, 0, "", digest()),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:A?", "assistant:B!"))}
    repaired, _ = repair_conversations(table)
    assert sorted((r.step, r.edit, r.turn, r.role, r.text) for r in repaired.where("conv_id = 2").collect()) == [
        (0, "I", None, "user", ""), (1, "K", 0, "assistant", "Yes.")]


def test_no_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert [t.collect() for t in repair_conversations(none)] == [[], []]
