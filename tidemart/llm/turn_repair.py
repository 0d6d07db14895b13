"""Cheapest edits that bring the turns of conversations back into order.

A conversation is in order when an optional system turn is followed by user and assistant
turns in alternation, the assistant last.  Each turn becomes one letter for its role and
fault.  Equal letter sequences are solved once; frequent pairs of letters are replaced by
symbols of their own, again and again (Re-Pair), and each symbol gets one table of the
cheapest edits from every state to every other.  The tables of longer symbols are products
of those of their halves, so all conversations share them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.llm.storage import stored

# Edits and what they cost; a truncated turn that stays costs as much more.
KEEP, DELETE, RENAME, INSERT = "K", "D", "R", "I"
COST = {KEEP: 0, DELETE: 4, RENAME: 3, INSERT: 3}
TRUNCATED_COST = 3
# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "o": {}}
ENDS = (START, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}
# A turn that must go; the others are the first letter of their role (o: any other), a capital if truncated.
MUST_GO = "x"
LETTERS = MUST_GO + "suaoSUAO"
SHORT = 64

# A text in parts, so that longer ones are joined without copying: a string or a pair.
Rope = str | tuple
Table = list[list[tuple[int, Rope] | None]]


def characters(rope: Rope) -> Iterator[str]:
    parts = [rope]
    while parts:
        part = parts.pop()
        if isinstance(part, str):
            yield from part
        else:
            parts += (part[1], part[0])


def _joined(a: Rope, b: Rope) -> Rope:
    if not a or not b:
        return a or b
    return a + b if isinstance(a, str) and isinstance(b, str) and len(a) + len(b) <= SHORT else (a, b)


def _better(new: tuple[int, Rope], old: tuple[int, Rope] | None) -> bool:
    """Whether ``new`` is cheaper, or as cheap and first in the alphabet.

    Edits of one sequence that are equally cheap are never a beginning of one another, so
    that order also holds for whatever is joined to them.
    """
    if old is None or new[0] != old[0]:
        return old is None or new[0] < old[0]
    return next((x < y for x, y in zip(characters(new[1]), characters(old[1])) if x != y), False)


def _least(*tables: Table) -> Table:
    out: Table = [[None] * 4 for _ in range(4)]
    for table in tables:
        for i, row in enumerate(table):
            for j, entry in enumerate(row):
                if entry and _better(entry, out[i][j]):
                    out[i][j] = entry
    return out


def product(left: Table, right: Table) -> Table:
    """Cheapest edits from state to state through ``left``, then ``right``."""
    out: Table = [[None] * 4 for _ in range(4)]
    for i, row in enumerate(left):
        for k, one in enumerate(row):
            for j, other in enumerate(right[k]) if one else ():
                if other:
                    entry = (one[0] + other[0], _joined(one[1], other[1]))
                    if _better(entry, out[i][j]):
                        out[i][j] = entry
    return out


def _moves(roles: str, edit: str, extra: int = 0) -> Table:
    table: Table = [[None] * 4 for _ in range(4)]
    for role in roles:
        for i, j in FOLLOWS[role].items():
            table[i][j] = (COST[edit] + extra, edit)
    return table


def _stay(cost: int, edit: str) -> Table:
    return [[(cost, edit) if i == j else None for j in range(4)] for i in range(4)]


def letter_tables() -> tuple[Table, list[Table]]:
    """The table of inserted turns alone, and that of each of ``LETTERS`` with insertions behind it."""
    one = _moves("ua", INSERT)
    inserted = _least(_stay(0, ""), one, product(one, one), product(product(one, one), one))
    tables = []
    for letter in LETTERS:
        choices = [_stay(COST[DELETE], DELETE)]
        if letter != MUST_GO:
            extra = TRUNCATED_COST if letter.isupper() else 0
            choices += [_moves(letter.lower(), KEEP, extra), _moves("ua", RENAME, extra)]
        tables.append(product(_least(*choices), inserted))
    return inserted, tables


def frequent_pairs(text: np.ndarray, symbols: int) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Replace pairs of symbols that occur twice or more by new symbols until there are none.

    Returns the pair behind each new symbol, numbered from ``symbols``, and the shorter text.  Negative
    numbers part sequences.  Each turn takes the most frequent pair and those at least
    half as frequent that can't overlap with one taken.
    """
    rules: list[tuple[int, int]] = []
    while len(text) > 1:
        base = symbols + len(rules)
        code = np.where((text[:-1] >= 0) & (text[1:] >= 0), text[:-1] * base + text[1:], -1)
        pairs, counts = np.unique(code[code >= 0], return_counts=True)
        if not len(pairs) or counts.max() < 2:
            break
        firsts, seconds, taken = set(), set(), {}
        for at in np.argsort(-counts, kind="stable"):
            if counts[at] < max(2, counts.max() / 2):
                break
            a, b = divmod(int(pairs[at]), base)
            if a not in seconds and b not in firsts and (a != b or a not in firsts and a not in seconds):
                firsts.add(a)
                seconds.add(b)
                taken[int(pairs[at])] = symbols + len(rules)
                rules.append((a, b))
        known = np.array(sorted(taken))
        hit = np.flatnonzero(np.isin(code, known))
        # In a run of one symbol every second pair counts.
        order = np.arange(len(hit))
        run = np.maximum.accumulate(np.where(np.diff(hit, prepend=-2) > 1, order, 0))
        hit = hit[(order - run) % 2 == 0]
        text = text.copy()
        text[hit] = np.array([taken[k] for k in known.tolist()])[np.searchsorted(known, code[hit])]
        text = np.delete(text, hit + 1)
    return rules, text


def cheapest_edits(sequences: list[str]) -> list[tuple[int, str]]:
    """Cost and edits of each sequence of ``LETTERS``; of equally cheap ones, the first in the alphabet."""
    number = {letter: i for i, letter in enumerate(LETTERS)}
    flat = np.array([n for s in sequences for n in (*(number[c] for c in s), -1)], dtype=np.int64)
    rules, flat = frequent_pairs(flat, len(LETTERS))
    inserted, tables = letter_tables()
    for a, b in rules:
        tables.append(product(tables[a], tables[b]))
    done = []
    for part in np.split(flat, np.flatnonzero(flat < 0) + 1)[:-1]:
        level = [inserted, *(tables[k] for k in part[:-1])]
        while len(level) > 1:  # halves, so that ties are compared over short texts
            level = [product(*level[i:i + 2]) if i + 1 < len(level) else level[i] for i in range(0, len(level), 2)]
        best = None
        for state in ENDS:
            entry = level[0][START][state]
            if entry and _better(entry, best):
                best = entry
        done.append((best[0], "".join(characters(best[1]))))
    return done


def edit_steps(letters: str, edits: str) -> list[dict]:
    """Each edit with the place of its turn (from 1; none if inserted) and the role it gives."""
    state, place, steps = START, 0, []
    for edit in edits:
        place += edit != INSERT
        step = {"edit": edit, "place": None if edit == INSERT else place, "role": None}
        if edit != DELETE:
            role = letters[place - 1].lower() if edit == KEEP else "a" if state == USER else "u"
            step["role"] = None if edit == KEEP else ROLES[role]
            state = FOLLOWS[role][state]
        steps.append(step)
    return steps


def repair_plans(sequences: DataFrame) -> DataFrame:
    """``letters`` with the ``cost``, ``audit`` and ``steps`` of their cheapest repair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = pa.struct([("edit", pa.string()), ("place", pa.int32()), ("role", pa.string())])
        for batch in batches:
            letters = batch.column("letters").to_pylist()
            found = cheapest_edits(letters)
            yield pa.RecordBatch.from_arrays(
                [batch.column("letters"), pa.array([c for c, _ in found], pa.int64()), pa.array([e for _, e in found], pa.string()),
                 pa.array([edit_steps(s, e) for s, (_, e) in zip(letters, found)], pa.list_(step))],
                ["letters", "cost", "audit", "steps"])

    return sequences.mapInArrow(run, "letters string, cost long, audit string, "
                                     "steps array<struct<edit: string, place: int, role: string>>")


def turn_faults(turns: DataFrame) -> DataFrame:
    """Every turn's ``place`` in its conversation, first ``fault`` (or null) and ``letter``.

    ``illegal`` says that its role can't follow that of the turn before, ``new_turn`` that its
    number is the first of its kind.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    line = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    first = F.substring("role", 1, 1)
    rows = (rows.withColumn("place", F.row_number().over(line))
            .withColumn("illegal", ~F.concat(F.lag(first).over(line), first).isin("su", "ua", "au"))
            .withColumn("new_turn", F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(line)))
            .withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place"))))
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    known = F.when(first.isin("s", "u", "a"), first).otherwise("o")
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
              .when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))
    return rows.withColumn("fault", fault).withColumn("letter", letter).drop("copy")


def conversation_summaries(judged: DataFrame) -> DataFrame:
    """Per conversation: how many turns are missing, faulty or out of order, and its ``letters``."""
    count = lambda condition: F.coalesce(F.count_if(condition), F.lit(0)).cast("long")
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long")
    ordered = F.sort_array(F.collect_list(F.struct("place", "letter")))
    return judged.groupBy("conv_id").agg(
        gaps.alias("gaps"), *[count(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        count(F.col("illegal")).alias("illegal"), F.array_join(F.transform(ordered, lambda x: x["letter"]), "").alias("letters"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repaired turns, and a summary of each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; further columns are ignored.  The first table
    has ``conv_id``, ``step``, ``edit``, ``turn``, ``role`` and ``text`` for every turn that was there or is
    inserted (empty text, no ``turn``); those with edit ``D`` are deleted.  The second has the counts of
    :func:`conversation_summaries`, the ``cost`` and the edits (``audit``).

    Turns sort by ``turn`` (null first), then role and text.  A turn's first fault counts: blank,
    a duplicate of an earlier turn, or truncated (no ``.``, ``!`` or ``?`` at its end).  Blank and duplicate
    turns must go.  Null roles and texts are empty; a null ``conv_id`` is one conversation; an
    empty table gives empty tables.  Texts of one conversation pass through one task, sorted on
    disk if need be; only one letter per turn is held in memory.
    """
    judged = stored(turn_faults(turns))
    summaries = stored(conversation_summaries(judged))
    plans = stored(repair_plans(summaries.select("letters").distinct()))
    steps = summaries.join(plans, "letters").select("conv_id", F.posexplode("steps").alias("step", "s"))
    s, t = steps.alias("s"), judged.alias("t")
    repaired = s.join(t, F.col("s.conv_id").eqNullSafe(F.col("t.conv_id")) & (F.col("s.s.place") == F.col("t.place")), "left").select(
        "s.conv_id", "s.step", "s.s.edit", "t.turn", F.coalesce("s.s.role", "t.role").alias("role"),
        F.coalesce("t.text", F.lit("")).alias("text"))
    return repaired, summaries.join(plans.drop("steps"), "letters").drop("letters")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``conversations``: what was wrong, the edits and a digest of the repaired turns.

    The digest is that of ``role:text`` lines.  A conversation without turns has zeros, no edits and the digest of
    an empty text.
    """
    repaired, summaries = repair_conversations(turns)
    line: Column = F.struct("step", F.concat("role", F.lit(":"), "text").alias("line"))
    texts = (repaired.where(F.col("edit") != DELETE).groupBy("conv_id")
             .agg(F.array_join(F.transform(F.sort_array(F.collect_list(line)), lambda x: x["line"]), "\n").alias("whole"))
             .select("conv_id", F.sha2(F.col("whole").cast("binary"), 256).alias("repaired_sha256")))
    out = conversations.select("conv_id").distinct()
    for part in (summaries, texts):
        part = part.withColumnRenamed("conv_id", "same")
        out = out.join(part, F.col("conv_id").eqNullSafe(F.col("same")), "left").drop("same")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return out.select("conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers],
                      F.coalesce("audit", F.lit("")).alias("audit"),
                      F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
