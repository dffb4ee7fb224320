"""Spelling variants: words one letter apart, each led back to its most frequent form.

Pairs of near words are what the composition of three machines accepts: the
minimal acceptor of the vocabulary, a transducer that makes exactly one edit,
and the acceptor again.  As long as no edit is made, both acceptors are in the same
place, so the composition is cut by where it starts: each part holds the
words that agree in all letters but those of one short stretch, and the edit
lies in that stretch.  Spark groups the words by part; a task composes the
machines of one part after the other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_search.sources.tables import materialize
from catalog_search.workers import ensure_importable

RUN = r"[A-Za-z\x{C0}-\x{FF}]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PART_WORDS = 20_000  # more words than this in one part are divided by shorter stretches


def word_counts(docs: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """``word, n``: runs of letters in all texts, A-Z lower-cased, that are long and frequent enough."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("run"))
    return (runs.where(F.char_length("run") >= min_letters)
            .groupBy(F.translate("run", CAPITALS, CAPITALS.lower()).alias("word")).agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


class Acceptor:
    """Minimal acceptor of a few words; states with the same endings are one state."""

    def __init__(self, words: Iterable[str]):
        self.states: dict[tuple, int] = {}
        self.edges: list[dict[str, int]] = []
        self.final: list[bool] = []
        path: list[tuple[dict, bool]] = [({}, False)]  # states along the last word, not yet merged
        last = ""
        for word in sorted(words):
            same = 0
            while same < min(len(last), len(word)) and last[same] == word[same]:
                same += 1
            self._merge(path, last, same)
            path += [({}, False) for _ in word[same:]]
            path[-1] = (path[-1][0], True)
            last = word
        self._merge(path, last, 0)
        self.start = self._state(*path[0])

    def _merge(self, path: list, word: str, keep: int) -> None:
        while len(path) > keep + 1:
            state = self._state(*path.pop())
            path[-1][0][word[len(path) - 1]] = state

    def _state(self, edges: dict[str, int], final: bool) -> int:
        state = self.states.setdefault((final, *edges.items()), len(self.edges))
        if state == len(self.edges):
            self.edges.append(edges)
            self.final.append(final)
        return state


class Composition:
    """Pairs that two acceptors accept with one replaced letter, or one more in the second."""

    def __init__(self, short: Acceptor, long: Acceptor):
        self.short, self.long = short, long
        self.known: dict[tuple, list[str]] = {}

    def endings(self, a: Acceptor, p: int, b: Acceptor, q: int) -> list[str]:
        """Endings that ``a`` accepts from state ``p`` and ``b`` from ``q``."""
        key = (a is b, p, q)
        found = self.known.get(key)
        if found is None:
            found = [""] if a.final[p] and b.final[q] else []
            more = b.edges[q]
            for letter, state in a.edges[p].items():
                if letter in more:
                    found += [letter + rest for rest in self.endings(a, state, b, more[letter])]
            self.known[key] = found
        return found

    def replaced(self) -> Iterator[tuple[str, str]]:
        a = self.short
        todo = [("", a.start)]
        while todo:
            read, state = todo.pop()
            edges = sorted(a.edges[state].items())
            for i, (x, p) in enumerate(edges):
                todo.append((read + x, p))
                for y, q in edges[:i]:
                    for rest in self.endings(a, p, a, q):
                        yield read + x + rest, read + y + rest

    def inserted(self, at_end: bool) -> Iterator[tuple[str, str]]:
        """Pairs (word, word with one more letter); the letter stands where the two first differ.

        It may stand behind all letters of the first word only if ``at_end``.
        """
        a, b = self.short, self.long
        todo = [("", a.start, b.start)]
        while todo:
            read, p, q = todo.pop()
            for y, after in b.edges[q].items():
                if at_end and a.final[p] and b.final[after]:
                    yield read, read + y
                for x, state in a.edges[p].items():
                    if x == y:
                        todo.append((read + x, state, after))
                    elif x in b.edges[after]:
                        for rest in self.endings(a, state, b, b.edges[after][x]):
                            yield read + x + rest, read + y + x + rest


def _near_in_part(words: list[tuple[str, int, int, int, int]]) -> dict[str, list]:
    """For each word of a part that has near words there: their number, and the most frequent one."""
    size, low, high = words[0][2:5]
    free: tuple[dict, dict] = ({}, {})
    for word, n, *_ in words:
        more = len(word) - size
        free[more][word[low:high + more]] = (word, n)
    near: dict[str, list] = {}
    if len(words) < 2 or not free[0]:
        return near
    machines = Composition(*map(Acceptor, free))
    pairs = [(free[0][a], free[0][b]) for a, b in machines.replaced()]
    if free[1]:
        pairs += [(free[0][a], free[1][b]) for a, b in machines.inserted(high == size)]
    for pair in pairs:
        for (word, _), (other, n) in (pair, pair[::-1]):
            best = near.setdefault(word, [0, 0, ""])
            best[0] += 1
            if n > best[1] or n == best[1] and other < best[2]:
                best[1:] = n, other
    return near


def _compose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    out: list[tuple] = []
    for _, part in groupby(rows, lambda row: row[0]):
        out += [(word, *best) for word, best in _near_in_part([row[1:] for row in part]).items()]
        if len(out) > 10_000:
            yield _near_rows(out)
            out = []
    yield _near_rows(out)


def _near_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))],
                           names=["word", "n_near", "form_n", "form"])


def _in_part(size: Column, low: Column, high: Column) -> list[Column]:
    """Columns that place a word in the part of pairs whose shorter word has ``size`` letters and differs in [low, high)."""
    behind = high + F.char_length("word") - size
    outside = F.concat_ws(" ", size, low, high, F.substring("word", F.lit(1), low), F.substring("word", behind + 1, F.char_length("word")))
    return [outside.alias("part"), F.col("word"), F.col("n"), size.alias("size"), low.alias("low"), high.alias("high")]


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, form_n, form``: number of words one edit away, and the most frequent of them.

    Equally frequent ones go by code point.  Words without a near word are left out.
    """
    ensure_importable(words.sparkSession)
    letters = F.char_length("word")
    sized = words.select("word", "n", F.explode(F.array(letters, letters - 1)).alias("size"))
    # Two stretches for common words, more for very long ones.
    stretches = F.greatest(F.lit(2), F.ceil(F.col("size") / F.greatest(F.lit(8.0), F.sqrt("size")))).cast("int")
    cut = lambda i: F.floor(i * F.col("size") / F.col("stretches")).cast("int")
    parted = (sized.withColumn("stretches", stretches).withColumn("i", F.explode(F.sequence(F.lit(0), F.col("stretches") - 1)))
              .select("word", "n", "size", cut(F.col("i")).alias("low"), cut(F.col("i") + 1).alias("high"))
              .select(*_in_part(F.col("size"), F.col("low"), F.col("high"))))
    small = None
    while True:
        parted = materialize(parted)
        large = materialize(parted.where("high - low > 1").groupBy("part").agg(F.count("*").alias("words")).where(F.col("words") > PART_WORDS).select("part"))
        fitting = parted if large.isEmpty() else parted.join(large, "part", "left_anti")
        small = fitting if small is None else small.union(fitting)
        if large.isEmpty():
            break
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        halves = F.array(F.struct(F.col("low").alias("a"), middle.alias("b")), F.struct(middle.alias("a"), F.col("high").alias("b")))
        parted = (parted.join(large, "part", "left_semi").withColumn("half", F.explode(halves))
                  .select("word", "n", "size", "half").select(*_in_part(F.col("size"), F.col("half.a"), F.col("half.b"))))
    found = small.repartition("part").sortWithinPartitions("part").mapInArrow(_compose, "word string, n_near bigint, form_n bigint, form string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best")).select(
        "word", "n_near", (-F.col("best.n")).alias("form_n"), F.col("best.form").alias("form"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``form`` ends.  Each step doubles the distance covered."""
    links = materialize(forms)
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(links.join(further, "root", "left"))
        if moved.where("next IS NOT NULL").isEmpty():
            return links
        links = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """One row per word of the texts: ``word, n, n_near, form, form_n, root``.

    Words are runs of Latin letters with at least ``min_letters`` letters and
    ``min_count`` occurrences.  ``form`` is the most frequent word one edit away (a letter
    more, less or replaced) if it is at least twice as frequent, else null; ``root`` is where
    following forms from word to word ends, the word itself without a form.
    A null text has no words; no texts give no rows.
    """
    words = materialize(word_counts(docs, min_letters, min_count))
    twice = F.col("form_n") >= 2 * F.col("n")
    rows = materialize(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(twice, F.col("form")).alias("form"),
        F.when(twice, F.col("form_n")).alias("form_n")))
    roots = _roots(rows.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return rows.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
