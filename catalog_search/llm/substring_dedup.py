"""Removal of passages that an earlier document already holds."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_search.llm.columns import versions
from catalog_search.llm.words import WordHashes, Windows, signed, slices, texts_of
from catalog_search.sources.tables import written
from catalog_search.workers import ensure_importable

PASSAGE_WORDS = 50
PHRASE_WORDS = 10
BATCH_BYTES = 2_000_000
BLOCK = 1 << 16

SPAN = "start int, windows int"


def phrases(windows: Windows, n: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pick one phrase for each window of ``length`` words of a text with ``n`` words.

    The phrase with the smallest hash stands for the window, so equal windows
    pick equal phrases wherever they are.  Neighbouring windows mostly share
    theirs: returns the first window, the number of windows and the phrase of
    each such run.
    """
    hashes = windows.hash(np.arange(n - PHRASE_WORDS + 1), PHRASE_WORDS)
    width, total = length - PHRASE_WORDS + 1, n - length + 1
    picked = np.empty(total, np.int64)
    for a in range(0, total, BLOCK):
        b = min(total, a + BLOCK)
        view = np.lib.stride_tricks.sliding_window_view(hashes[a:b + width - 1], width)
        picked[a:b] = view.argmin(axis=1) + np.arange(a, b)
    starts = np.concatenate([[0], np.flatnonzero(np.diff(picked)) + 1])
    return starts, np.diff(np.append(starts, total)), hashes[picked[starts]]


def _find_phrases(length: int) -> Callable:
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches, BATCH_BYTES):
            rows, parts = [], []
            for k, text in enumerate(texts_of(batch.column("text"))):
                words = text.split()
                if len(words) >= length:
                    w = Windows(hashes.of(words))
                    starts, counts, phrase = phrases(w, len(words), length)
                    parts.append((starts, counts, phrase, w.hash(starts, counts + length - 1)))
                    rows += [k] * len(starts)
            if rows:
                starts, counts, phrase, passage = map(np.concatenate, zip(*parts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows)), batch.column("version").take(pa.array(rows)),
                     pa.array(starts.astype(np.int32)), pa.array(counts.astype(np.int32)),
                     pa.array(signed(phrase)), pa.array(signed(passage))],
                    ["doc_id", "version", "start", "windows", "phrase", "passage"])

    return find


def _hash_windows(length: int) -> Callable:
    def hash_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches, BATCH_BYTES):
            rows, parts = [], [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
            for k, (text, spans) in enumerate(zip(texts_of(batch.column("text")), batch.column("spans").to_pylist())):
                w = Windows(hashes.of(text.split()))
                starts = np.unique(np.concatenate([np.arange(s["start"], s["start"] + s["windows"]) for s in spans]))
                parts.append((starts, w.hash(starts, length)))
                rows += [k] * len(starts)
            starts, found = map(np.concatenate, zip(*parts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())),
                 batch.column("version").take(pa.array(rows, pa.int64())),
                 pa.array(starts.astype(np.int32)), pa.array(signed(found))], ["doc_id", "version", "start", "window"])

    return hash_windows


def _passages(spans: list[dict], length: int) -> list[tuple[int, int, int]]:
    """Merge a document's repeated windows into passages: first word, end, and last of the first holders."""
    out: list[tuple[int, int, int]] = []
    for s in sorted(spans, key=lambda s: s["start"]):
        a, b, holder = s["start"], s["start"] + s["windows"] + length - 1, s["first_doc"]
        if out and a <= out[-1][1]:
            a, b, holder = out[-1][0], max(b, out[-1][1]), max(holder, out.pop()[2])
        out.append((a, b, holder))
    return out


def _remove(length: int) -> Callable:
    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, BATCH_BYTES):
            ids: dict[bytes, int] = {}
            docs = batch.column("doc_id").to_pylist()
            texts = [x.split() for x in texts_of(batch.column("text"))]
            coded = [tuple(ids.setdefault(w, len(ids)) for w in words) for words in texts]
            automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
            for words, spans in zip(coded, batch.column("spans").to_pylist()):
                for a, b, holder in _passages(spans or [], length):
                    known = automaton.get(words[a:b], None)
                    if known is None or known[1] > holder:
                        automaton.add_word(words[a:b], (b - a, holder))
            kept, removed = [], []
            if len(automaton):
                automaton.make_automaton()
            for doc_id, words, code in zip(docs, texts, coded):
                change = np.zeros(len(words) + 1, np.int64)
                if len(automaton) and code:
                    for last, (n, holder) in automaton.iter(code):
                        if doc_id > holder:
                            change[last + 1 - n] += 1
                            change[last + 1] -= 1
                gone = np.cumsum(change[:-1]) > 0
                removed.append(int(np.count_nonzero(gone)))
                kept.append(b" ".join(w for w, g in zip(words, gone.tolist()) if not g) if removed[-1] else b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string()),
                 pa.array(map(len, texts), pa.int64()), pa.array(removed, pa.int64())],
                ["doc_id", "text", "n_words", "n_removed"])

    return remove


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Windows of each text that a document with a smaller key holds, as runs with their first holder.

    Each run of windows is represented by one short phrase.  Phrases found in a
    single document end the search there.  A run that another document holds
    whole is settled by one hash; only runs that differ around the same phrase
    are compared window by window.
    """
    found = written(texts.mapInArrow(
        _find_phrases(length), f"doc_id bigint, version bigint, {SPAN}, phrase bigint, passage bigint"), "phrases")
    recurring = written(
        found.groupBy("phrase").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"),
                                    (F.min("passage") != F.max("passage")).alias("varied"))
        .where("a < b").select("phrase", "varied"), "recurring-phrases")
    found = written(found.join(recurring, "phrase").drop("phrase"), "phrase-places")
    firsts = written(found.groupBy("passage").agg(F.min("doc_id").alias("first_doc")), "first-holders")
    found = found.join(firsts, "passage")
    whole = found.where("doc_id > first_doc").select("doc_id", "version", "start", "windows", "first_doc")
    open_runs = found.where("doc_id = first_doc AND varied").groupBy("doc_id", "version").agg(
        F.collect_list(F.struct("start", "windows")).alias("spans"))
    single = written(texts.join(open_runs, ["doc_id", "version"]).mapInArrow(
        _hash_windows(length), "doc_id bigint, version bigint, start int, window bigint"), "single-windows")
    seen = written(single.groupBy("window").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("b"))
                   .where("first_doc < b").drop("b"), "repeated-windows")
    single = single.join(seen, "window").where("doc_id > first_doc").select(
        "doc_id", "version", "start", F.lit(1).alias("windows"), "first_doc")
    return whole.union(single)


def remove_repeated_passages(docs: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """Remove every word inside ``length`` consecutive words that an earlier document holds too.

    Words lie between ASCII white space.  Earlier means a smaller ``doc_id``,
    and all windows are judged on the input.  Recurring passages are confirmed
    across the corpus; then all documents stream through automata compiled
    from the passages of their own batch, which locate every occurrence word
    by word.  Returns doc_id, text (the kept words joined by one space),
    n_words and n_removed, one row per input row with a key.  A null text has no words.
    """
    ensure_importable(docs.sparkSession)
    texts = versions(docs)
    spans = repeated_spans(texts, length).groupBy("doc_id", "version").agg(
        F.collect_list(F.struct("start", "windows", "first_doc")).alias("spans"))
    return texts.join(spans, ["doc_id", "version"], "left").select("doc_id", "text", "spans").mapInArrow(
        _remove(length), "doc_id bigint, text string, n_words bigint, n_removed bigint")
